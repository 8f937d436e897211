"""Data-quality operators: column profiles, duplicate keys, orphan keys, rule screening.

Each operator is a fixed number of aggregations with map-side partial
aggregation, so its cost grows linearly with the data and no group is ever
gathered whole: a profile is one global aggregate per table, and key checks
aggregate the fact per key before comparing it with the dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.parsing import space_trim
from starloom.operators.conform import TEXT_RULES, ConformSpec, parse_check
from starloom.operators.star import fits_broadcast

# Stored size (bytes) up to which the keys of a dimension are broadcast.
KEY_BROADCAST_LIMIT = 32 * 1024 * 1024


def column_profile(raw: DataFrame, spec: ConformSpec, table_name: str) -> DataFrame:
    """Per staging column: rows, NULLs, blank values and values its conform rule rejects.

    Blank means empty after removing leading and trailing spaces.  Columns
    conformed as text (flags included) and copied columns never count as bad.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("_total")]
    for i, rule in enumerate(spec.columns):
        c = F.col(rule.src)
        text = c.cast("string")
        blank = c.isNotNull() & (space_trim(text) == "")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(blank).alias(f"_b{i}"))
        if rule.rule in TEXT_RULES:
            aggs.append(F.lit(0).cast("bigint").alias(f"_x{i}"))
        else:
            bad = c.isNotNull() & ~blank & parse_check(rule, c).isNull()
            aggs.append(F.count_if(bad).alias(f"_x{i}"))
    totals = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(rule.src).alias("column_name"), F.lit(i).alias("position"),
                 F.col(f"_n{i}").alias("null_count"), F.col(f"_b{i}").alias("blank_count"),
                 F.col(f"_x{i}").alias("bad_count"))
        for i, rule in enumerate(spec.columns)]))
    return totals.select(F.col("_total").alias("total_rows"), rows.alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "total_rows",
        "r.null_count", "r.blank_count", "r.bad_count")


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys on two or more rows, with their row count and number of distinct whole rows.

    Whole rows are first counted (NULLs compare equal when grouping), then
    the distinct rows of each key are counted; NULL keys are ignored.
    """
    per_row = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("row_count"),
                                       F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("row_count") >= 2).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
        F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"))


def orphan_keys(fact: DataFrame, checks: Sequence[tuple[str, DataFrame, str]],
                table_name: str) -> DataFrame:
    """Per checked fact key column: rows, NULL keys, orphan rows and distinct orphan keys.

    ``checks`` holds ``(fact_column, dimension, dimension_key)`` triples.  The
    fact is read once: its key columns are unpivoted into (column, key) pairs
    and counted per pair with map-side partial aggregation, so each distinct
    key value travels as one row however many facts carry it.  The counted
    keys are then compared with the union of the dimensions' distinct keys,
    tagged by column.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.col(col).cast("bigint").alias("_k"))
        for col, _, _ in checks]))
    per_key = fact.select(pairs.alias("_e")).select("_e.*") \
        .groupBy("column_name", "_k").agg(F.count(F.lit(1)).alias("_n"))
    known_parts = [dim.where(F.col(key).isNotNull())
                   .select(F.lit(col).alias("column_name"), F.col(key).cast("bigint").alias("_k"))
                   for col, dim, key in checks]
    known = known_parts[0]
    for part in known_parts[1:]:
        known = known.unionByName(part)
    known = known.distinct().withColumn("_known", F.lit(True))
    joined = per_key.join(known, ["column_name", "_k"], "left")
    orphan = F.col("_k").isNotNull() & F.col("_known").isNull()
    return joined.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "total_rows", "null_rows",
             "orphan_rows", "orphan_keys")


def key_exists(df: DataFrame, key: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: the row's key occurs in the dimension (NULL keys never do).

    The dimension is reduced to its distinct keys first, so a repeated
    dimension key does not repeat the row. Keys of a small dimension go to every
    task; those of a large one are hashed, so the rows of a frequent key stream past
    them and are not sorted.
    """
    known = dim.where(F.col(dim_key).isNotNull()).select(F.col(dim_key).alias(f"_{flag}_k")).distinct() \
        .withColumn(f"_{flag}_hit", F.lit(True))
    known = F.broadcast(known) if fits_broadcast(dim, KEY_BROADCAST_LIMIT) else known.hint("shuffle_hash")
    joined = df.join(known,
                     F.col(key) == F.col(f"_{flag}_k"), "left")
    return joined.withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False))) \
                 .drop(f"_{flag}_k", f"_{flag}_hit")


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition marks the row bad, NULL when none does."""
    out = None
    for name, broken in reversed(list(rules)):
        out = F.when(broken, F.lit(name)).otherwise(out if out is not None else F.lit(None).cast("string"))
    return out
