"""Stored warehouse tables.

A :class:`TableStore` keeps Parquet tables under one root folder on shared
storage and registers each in a catalog namespace, so that SQL can name them
as ``namespace.table``.  Saving a table replaces its earlier contents by
writing a new version next to them.  The stored data is a pure function of
the job's inputs, so rerunning a job after a stop midway leaves the same
tables.

Spark cannot overwrite a folder it is reading from.  Tables that are read
and rewritten are therefore kept as versions in ``version=<n>`` sub-folders,
and readers take the greatest version whose write committed (it holds
Spark's ``_SUCCESS`` marker).  A write that dies before its commit stays
invisible, and rerunning it rewrites the same version number.
:class:`VersionedTable` rewrites whole tables; :class:`KeyedTable` rewrites
only the key buckets a merge touches (see :mod:`starloom.operators.merge`) and
commits each merge with a small index of which versions hold each bucket.
Earlier versions stay, unless a job asks a store to remove those that it wrote itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.latest import latest_per_key
from starloom.sources.fs import exists, list_names, remove_folder

VERSION_COLUMN = "version"


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


class TableStore:
    """Parquet tables under ``root``, registered in catalog namespace ``namespace``.

    Each save writes a complete new version of the table in its own folder
    (``<root>/<namespace>/<name>/version=<n>``) and points the catalog table at
    it.  Nothing is deleted: a save that stops midway leaves the previous
    version current, and readers never see a half-written table.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "warehouse"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._written: dict[str, set[int]] = {}

    def ensure_namespace(self) -> None:
        """Create the namespace if it is absent (idempotent)."""
        location = f"{self.root}/_namespace/{self.namespace}.db"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(self.namespace)} "
                       f"LOCATION '{location}'")

    def path(self, name: str) -> str:
        """The folder holding the versions of table ``name``."""
        return f"{self.root}/{self.namespace}/{name}"

    def qualified(self, name: str) -> str:
        return f"{_quote(self.namespace)}.{_quote(name)}"

    def current_path(self, name: str) -> str | None:
        """The folder of the current (greatest committed) version of ``name``."""
        latest = _latest_committed(self.spark, self.path(name))
        return latest[1] if latest else None

    def register(self, name: str, path: str | None = None, partition_by: Sequence[str] = (),
                 schema: StructType | None = None) -> None:
        """Point catalog table ``namespace.name`` at stored files.

        The schema is read from the files unless given, as it must be for a folder that
        may hold none.
        An existing catalog entry is replaced only if it is an external table,
        whose files a drop leaves in place; a managed table is never dropped.
        """
        self.ensure_namespace()
        qualified = f"{self.namespace}.{name}"
        if self.spark.catalog.tableExists(qualified):
            table_type = self.spark.catalog.getTable(qualified).tableType
            if table_type == "MANAGED":
                raise ValueError(f"{qualified} is a managed table; it is not replaced")
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        location = (path or self.current_path(name) or self.path(name)).replace("'", "\\'")
        columns = f"({schema.toDDL()}) " if schema else ""
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} {columns}USING parquet LOCATION '{location}'")
        if partition_by:
            # Partition folders written by the job are added to the catalog.
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def save(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
             rebalance: bool = True) -> DataFrame:
        """Store ``df`` as a new version of table ``name`` and return the stored table.

        With ``partition_by`` and ``rebalance``, rows of one partition value are
        gathered into few tasks, and adaptive execution splits or merges those
        tasks towards the advisory size, so each folder gets a few well-sized
        files instead of one per input task.  That costs a shuffle; for a
        partition column with only a few values, where each task writes only a
        few files anyway, pass ``rebalance=False``.
        """
        if partition_by and rebalance:
            df = df.hint("rebalance", *partition_by)
        version = self._new_version(name)
        folder = f"{self.path(name)}/{VERSION_COLUMN}={version}"
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)
        self.register(name, folder, partition_by=partition_by)
        return self.spark.read.parquet(folder)

    def save_all(self, tables: Mapping[str, DataFrame], parallel: int = 4) -> None:
        """Store several tables, running up to ``parallel`` writes at once.

        Spark runs jobs submitted from several threads side by side, so small
        tables do not wait behind a large one.  A failed write raises after
        the others finish; every table that was written holds a complete new
        version, and a rerun writes all of them again.
        """
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = [pool.submit(self._write_version, df, name) for name, df in tables.items()]
            errors = [f.exception() for f in futures]
        for (name, _), error in zip(tables.items(), errors):
            if error is not None:
                raise error
        self.ensure_namespace()
        for name in tables:
            self.register(name)

    def _write_version(self, df: DataFrame, name: str) -> None:
        df.write.format("parquet").save(f"{self.path(name)}/{VERSION_COLUMN}={self._new_version(name)}")

    def _new_version(self, name: str) -> int:
        version = _next_version(self.spark, self.path(name))
        self._written.setdefault(name, set()).add(version)
        return version

    def remove_superseded(self, name: str) -> list[int]:
        """Remove the versions of ``name`` that this object has written and since replaced.

        Returns the older versions that are left: those of other runs, which are not this one's to remove.
        """
        latest = _latest_committed(self.spark, self.path(name))
        if latest is None:
            return []
        for version in sorted(self._written.get(name, set()) - {latest[0]}):
            remove_folder(self.spark, f"{self.path(name)}/{VERSION_COLUMN}={version}")
            self._written[name].remove(version)
        return sorted(v for v in _version_folders(self.spark, self.path(name)) if v != latest[0])

    def table(self, name: str) -> DataFrame:
        """The current version of a stored table, read from its files."""
        folder = self.current_path(name)
        if folder is None:
            raise ValueError(f"table {name} has no stored version under {self.path(name)}")
        return self.spark.read.parquet(folder)

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """(table_name, row_count) of stored tables, ordered by table_name."""
        return table_row_counts({n.lower(): self.table(n) for n in names})


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per named table, ordered by table_name: one global count each."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("table_name")


def _version_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """version number -> folder, for every ``version=<n>`` folder under ``path``."""
    out = {}
    for name, full, is_dir in list_names(spark, path):
        if is_dir and name.startswith(f"{VERSION_COLUMN}="):
            try:
                out[int(name.split("=", 1)[1])] = full
            except ValueError:
                continue
    return out


def _latest_committed(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The greatest committed version, checking versions from the newest down."""
    for version, folder in sorted(_version_folders(spark, path).items(), reverse=True):
        if exists(spark, f"{folder}/_SUCCESS"):
            return version, folder
    return None


def _next_version(spark: SparkSession, path: str) -> int:
    """One more than the greatest version folder present, committed or not, so nothing is overwritten."""
    numbers = []
    for name, _, is_dir in list_names(spark, path):
        if is_dir and name.startswith(f"{VERSION_COLUMN}="):
            try:
                numbers.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return max(numbers) + 1 if numbers else 1


class VersionedTable:
    """A stored table replaced by whole versions, for jobs that rewrite all of it.

    Version ``n`` lives in ``<path>/version=<n>``; readers take the greatest
    version whose write committed, so a write that dies midway is invisible
    and rewriting the same version number replaces it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_version(self) -> int | None:
        """The greatest committed version number, or None before the first write."""
        latest = _latest_committed(self.spark, self.path)
        return latest[0] if latest else None

    def read(self) -> DataFrame | None:
        """The current version, or None before the first committed write."""
        latest = _latest_committed(self.spark, self.path)
        return self.spark.read.parquet(latest[1]) if latest else None

    def write_version(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as version ``version``, replacing only that version's folder."""
        df.write.mode("overwrite").parquet(f"{self.path}/{VERSION_COLUMN}={version}")


BUCKET_COLUMN = "bucket"

# Keys per range bucket of a keyed table: about a gigabyte of fact rows, so a merge
# rewrites gigabyte pieces, and 10^12 keys make 10^5 buckets (a 10^5-row index).
DEFAULT_BUCKET_WIDTH = 10_000_000


def range_buckets(width: int):
    """Bucket numeric keys by ranges of ``width`` consecutive values.

    Keys issued in increasing order (line ids) then land in the newest
    buckets, so a load of new rows rewrites few buckets.
    """
    return lambda key: F.floor(key.cast("decimal(20,0)") / F.lit(width)).cast("bigint")


def hash_buckets(count: int):
    """Bucket any key by a stable hash into ``count`` buckets."""
    return lambda key: F.pmod(F.xxhash64(key), F.lit(count)).cast("bigint")


class Layer(NamedTuple):
    """Rows of one bucket written by one version: at most ``row_count``; the greatest ``latest_by`` wins over other layers."""

    version: int
    row_count: int | None = None
    latest_by: str | None = None


class KeyedTable:
    """A stored table keyed by one column, rewritten bucket by bucket.

    Rows are grouped into buckets of the key.  Each merge writes version ``n``
    holding only the buckets it touches (``<path>/version=<n>/bucket=<b>``),
    then a small index table ``<path>/_index/version=<n>`` naming the versions
    that hold the rows of each bucket.  The index write is the commit
    point: readers open the newest committed index, so a read costs one small
    table however many merges came before, and a merge that stopped before its
    index leaves the previous state current.

    A bucket is one layer, or several of which a reader keeps the latest row per
    key.  So a merge may add its rows to a large bucket without writing it again.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, bucket_of=None,
                 bucket_expr: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.bucket_of = bucket_of or range_buckets(DEFAULT_BUCKET_WIDTH)
        self.bucket_expr = bucket_expr

    @property
    def index_path(self) -> str:
        return f"{self.path}/_index"

    def current_version(self) -> int | None:
        """The version of the newest committed merge, or None before the first."""
        latest = _latest_committed(self.spark, self.index_path)
        return latest[0] if latest else None

    def layers(self) -> dict[int, list[Layer]]:
        """bucket -> the layers holding its current rows, oldest first (read from the index)."""
        latest = _latest_committed(self.spark, self.index_path)
        out: dict[int, list[Layer]] = {}
        if latest is not None:
            for row in self.spark.read.parquet(latest[1]).collect():
                r = row.asDict()
                out.setdefault(int(r[BUCKET_COLUMN]), []).append(Layer(int(r[VERSION_COLUMN]), r.get("row_count"), r.get("latest_by")))
        return {bucket: sorted(layers, key=lambda layer: layer.version) for bucket, layers in out.items()}

    def bucket_versions(self) -> dict[int, int]:
        """bucket -> the newest version holding rows of it."""
        return {bucket: layers[-1].version for bucket, layers in self.layers().items()}

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """Current rows (optionally of some buckets only), or None when nothing is stored."""
        return self.read_layers({b: layers for b, layers in self.layers().items() if buckets is None or b in set(buckets)})

    def read_layers(self, layers: Mapping[int, Sequence[Layer]]) -> DataFrame | None:
        """The rows of some layers, the latest per key where a bucket has several."""
        folders: dict[str | None, list[str]] = {}
        for bucket, some in sorted(layers.items()):
            latest_by = some[-1].latest_by if len(some) > 1 else None
            folders.setdefault(latest_by, []).extend(f"{self.path}/{VERSION_COLUMN}={x.version}/{BUCKET_COLUMN}={bucket}" for x in some)
        out = None
        for latest_by, chosen in folders.items():
            if latest_by is None:
                part = self.spark.read.parquet(*chosen)
            else:
                # Few keys repeat within one file, so rows go to their keys' tasks before the latest are looked for.
                rows = self.spark.read.option("mergeSchema", "true").parquet(*chosen).repartition(self.key)
                part = latest_per_key(rows, self.key, latest_by)
            out = part if out is None else out.unionByName(part, allowMissingColumns=True)
        return out

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the bucket column: ``bucket_expr`` over the row when given, else ``bucket_of(key)``."""
        expr = self.bucket_expr if self.bucket_expr is not None else self.bucket_of(F.col(self.key))
        return df.withColumn(BUCKET_COLUMN, expr.cast("bigint"))

    def write_buckets(self, df: DataFrame, version: int, buckets: Sequence[int], dropped: Sequence[int] = (),
                      layers: Mapping[int, Sequence[Layer]] | None = None) -> None:
        """Write rows carrying a bucket column as version ``version``, then commit its index.

        ``buckets`` are the buckets the rows hold, and ``dropped`` those that have no
        rows any more; every other bucket keeps what the previous index gives it.  Rewriting the same version (a
        replay) replaces it.  The rows replace their buckets, unless ``layers`` names all layers of
        each from now on; then they must also be grouped into few tasks per bucket already.
        """
        if layers is None:
            df = df.hint("rebalance", BUCKET_COLUMN)
            layers = {int(b): [Layer(version)] for b in buckets}
        df.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(f"{self.path}/{VERSION_COLUMN}={version}")
        mapping = self.layers()
        mapping.update(layers)
        for bucket in dropped:
            mapping.pop(int(bucket), None)
        rows = [(bucket, x.version, x.row_count, x.latest_by) for bucket, some in sorted(mapping.items()) for x in some]
        index = self.spark.createDataFrame(rows, f"{BUCKET_COLUMN} bigint, {VERSION_COLUMN} bigint, row_count bigint, latest_by string")
        index.coalesce(1).write.mode("overwrite").parquet(f"{self.index_path}/{VERSION_COLUMN}={version}")
