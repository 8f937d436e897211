"""Keyed merges: keep the latest version of each row.

``latest_per_key`` picks, for every key, the row with the greatest version
column using ``max_by`` over a struct of the row.  It is an ordinary
aggregate with map-side partial aggregation, so no key's versions are ever
sorted or gathered; each task keeps only the best row per key it has seen.

``merge_latest`` applies a batch to a :class:`~starloom.sources.store.KeyedTable`:
the latest version of each key in the batch is written as a new layer of the
buckets the batch touches, and readers keep the latest row over all layers.  Once
a bucket has many layers, the newest are joined with the batch, so its older
rows are written again only rarely: the cost of all merges grows with the rows that
arrive, even if every batch touches every bucket.  Merging the same batch again yields the same rows, and
the final table does not depend on how rows were split into batches or in
which order they came.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.latest import latest_per_key
from starloom.sources.store import BUCKET_COLUMN, KeyedTable, Layer

# Layers that a bucket may have before a merge joins some of them.
MOST_LAYERS = 16

# Tasks among which a merge spreads the rows of one bucket.
BUCKET_PIECES = 16


def merge_buckets(table: KeyedTable, batch: DataFrame, combine: Callable[[DataFrame], DataFrame],
                  table_version: int | None = None) -> int:
    """Rewrite the buckets of ``table`` that ``batch`` touches; return the version written.

    ``combine`` gets the buckets' stored rows together with the batch and returns their new
    rows; columns that only one side has are NULL on the other. Rows with a NULL key are left
    out. The touched bucket numbers are collected on the driver (one small integer each).
    ``table_version`` names the version to write, for example a stream's batch id plus one,
    so that a replayed batch rewrites the same version; a batch whose version is already
    committed changes nothing. By default the version is the current one plus one.
    """
    stored_version = table.current_version()
    if table_version is not None and stored_version is not None and table_version <= stored_version:
        return stored_version
    if table_version is None:
        table_version = 1 if stored_version is None else stored_version + 1
    keyed = table.with_bucket(batch.where(F.col(table.key).isNotNull()))
    # Finding the touched buckets reads only the key column, so the batch is not
    # kept between the two actions: recomputing it is cheaper than storing all of it.
    touched = sorted(r[0] for r in keyed.select(BUCKET_COLUMN).distinct().collect())
    if not touched:
        return stored_version if stored_version is not None else 0
    current = table.read(touched)
    combined = batch.where(F.col(table.key).isNotNull())
    if current is not None:
        combined = current.unionByName(combined, allowMissingColumns=True)
    table.write_buckets(table.with_bucket(combine(combined)), table_version, touched)
    return table_version


def layers_to_join(layers: list[Layer], row_count: int) -> list[Layer]:
    """The newest layers of a bucket that a batch of ``row_count`` rows is to be written together with.

    None while the bucket has few. Then the newest, and each older one that is no larger than
    what has been gathered, so that a row's layer at least doubles nearly every time the row is written again.
    """
    if len(layers) < MOST_LAYERS:
        return []
    joined = [layers[-1]]
    for layer in reversed(layers[:-1]):
        row_count += joined[-1].row_count or 0
        if layer.row_count is None or layer.row_count > row_count:
            break
        joined.append(layer)
    return joined[::-1]


def merge_latest(table: KeyedTable, batch: DataFrame, version: str,
                 table_version: int | None = None) -> int:
    """Merge ``batch`` into ``table`` keeping the latest row per key; return the version written.

    See :func:`merge_buckets` for ``table_version``.
    """
    stored_version = table.current_version()
    if table_version is not None and stored_version is not None and table_version <= stored_version:
        return stored_version
    if table_version is None:
        table_version = 1 if stored_version is None else stored_version + 1
    batch = batch.where(F.col(table.key).isNotNull())
    touched = {r[BUCKET_COLUMN]: r["count"] for r in table.with_bucket(batch).groupBy(BUCKET_COLUMN).count().collect()}
    if not touched:
        return stored_version if stored_version is not None else 0
    stored = table.layers()
    joined = {b: layers_to_join(stored.get(b, []), n) for b, n in touched.items()}
    older = table.read_layers({b: some for b, some in joined.items() if some})
    if older is not None:
        batch = older.unionByName(batch, allowMissingColumns=True)
    # One shuffle serves both the search for the latest rows and the files of each bucket.
    piece = F.pmod(F.xxhash64(table.key), F.lit(BUCKET_PIECES))
    spread = table.with_bucket(batch).withColumn("_piece", piece).repartition(BUCKET_COLUMN, "_piece")
    latest = latest_per_key(spread, [BUCKET_COLUMN, "_piece", table.key], version).drop("_piece")
    layers = {b: [x for x in stored.get(b, []) if x not in joined[b]]
              + [Layer(table_version, n + sum(x.row_count or 0 for x in joined[b]), version)] for b, n in touched.items()}
    table.write_buckets(latest, table_version, sorted(touched), (), layers)
    return table_version
