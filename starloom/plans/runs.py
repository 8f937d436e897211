"""Comparing report runs, and loading one table from many uneven CSV deliveries."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.csv import READ_OPTIONS, ends_inside_quotes, read_csv_with_schema
from starloom.sources.fs import list_files
from starloom.sources.store import TableStore

# ---------------------------------------------------------------- comparing two runs

DEFAULT_TOLERANCE = 1e-9


def compare_runs(earlier: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Every value that differs between two runs of a report with the same columns.

    Rows are matched by key, NULL equal to NULL; a key that occurs twice in one run fails the
    comparison. All other columns are numbers, equal if they differ by at most ``tolerance`` times
    the larger one. One row per key and measure: change is ``added``, ``removed`` or ``changed``.
    """
    measures = [c for c in new.columns if c not in keys]
    side = lambda df, name: df.select(*keys, F.lit(name).alias("_run"), F.struct(*[F.col(m).cast("double").alias(m) for m in measures]).alias("_row"))
    both = side(earlier, "earlier").unionByName(side(new, "new"))

    def only_row(run: str) -> Column:
        here = F.col("_run") == run
        return F.when(F.count_if(here) > 1, F.raise_error(F.lit(f"a key occurs more than once in the {run} run"))) \
            .otherwise(F.max(F.when(here, F.col("_row"))))

    matched = both.groupBy(*keys).agg(only_row("earlier").alias("_old"), only_row("new").alias("_new"))
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"_old.{m}").alias("earlier_value"), F.col(f"_new.{m}").alias("new_value"))
                                 for m in measures]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    rows = matched.select(*keys, change.alias("change"), values.alias("_v")).select(*keys, "_v.measure", "change", "_v.earlier_value", "_v.new_value")
    old, now = F.col("earlier_value"), F.col("new_value")
    equal = old.eqNullSafe(now) | F.coalesce(F.abs(old - now) <= tolerance * F.greatest(F.abs(old), F.abs(now)), F.lit(False))
    return rows.where((F.col("change") != "changed") | ~equal)


def report_run_comparison(new: DataFrame, saved_csv: str, keys: Sequence[str], tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Compare a report with the CSV that an earlier run of it saved."""
    return compare_runs(read_csv_with_schema(new.sparkSession, saved_csv, new.schema), new, keys, tolerance)


# ---------------------------------------------------------------- uneven CSV deliveries

_BROKEN, _FILE = "_broken_line", "_delivery_file"
LOADED, BROKEN = "loaded", "broken"


def delivery_layouts(spark: SparkSession, folder: str) -> dict[tuple[str, ...], tuple[list[str], bool]]:
    """Header -> (files that have it, whether one of them has line breaks inside fields).

    One pass over the lines finds each file's first line and lines that end inside quotes.
    """
    paths = [path for _, path in list_files(spark, folder, ".csv")]
    if not paths:
        raise ValueError(f"no CSV delivery in {folder}")
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                                          F.monotonically_increasing_id().alias("line"))
    files = lines.groupBy("path").agg(F.min_by("value", F.struct("block", "line")).alias("header"), F.bool_or(ends_inside_quotes("value")).alias("breaks"))
    layouts: dict[tuple[str, ...], tuple[list[str], bool]] = {}
    for row in files.orderBy("path").collect():
        header = tuple(next(csv.reader([row.header])))
        known, breaks = layouts.get(header, ([], False))
        layouts[header] = ([*known, row.path], breaks or row.breaks)
    return layouts


def _read_layout(spark: SparkSession, header: tuple[str, ...], files: list[str], breaks: bool) -> DataFrame:
    """The lines of files with one header: text fields, or the whole line if it has more fields than the header."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*header, _BROKEN]])
    options = READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN, "multiLine": str(breaks).lower()}
    rows = spark.read.schema(schema).options(**options).csv(files)
    unquoted = F.regexp_replace(_BROKEN, '"([^"]|"")*"', "")
    too_many = F.length(F.regexp_replace(unquoted, "[^,]", "")) >= len(header)
    return rows.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in header],
                       F.when(too_many, F.col(_BROKEN)).alias(_BROKEN), F.col("_metadata.file_path").alias(_FILE))


def csv_delivery_load(spark: SparkSession, folder: str, store: TableStore, name: str) -> DataFrame:
    """Load a folder of CSV deliveries, whose columns may differ in number and order, as one stored table.

    Each field goes to the column that its own file's header names, as text; an empty field is
    NULL, and so is a column that a file or a line lacks. A line with more fields than its header is
    not loaded: it is kept in the table ``<name>_broken_lines`` with its file. All else of its file is loaded.
    """
    layouts = delivery_layouts(spark, folder)
    columns = list(dict.fromkeys(c for header in layouts for c in header))
    lines = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True),
                   [_read_layout(spark, header, files, breaks) for header, (files, breaks) in layouts.items()])
    status = F.when(F.col(_BROKEN).isNull(), LOADED).otherwise(BROKEN)
    # Written once with all columns: a narrower read would not notice lines with too many fields.
    stored = store.save(lines.withColumn("_status", status), f"{name}_lines", partition_by=["_status"], rebalance=False)
    path, schema = store.current_path(f"{name}_lines"), stored.drop("_status").schema
    store.register(name, f"{path}/_status={LOADED}", schema=T.StructType([schema[c] for c in columns]))
    store.register(f"{name}_broken_lines", f"{path}/_status={BROKEN}", schema=T.StructType([schema[_FILE], schema[_BROKEN]]))
    return stored.where(F.col("_status") == LOADED).select(*columns)
