"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Makes Spark free the shuffle files of a query when it ends, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes after which Spark ends a batch of rows for a Python worker.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(table: DataFrame, path: str, batch_bytes: int | None = None) -> DataFrame:
    """The table written to shared storage and read back, so that later steps start from files.

    Nothing needs the shuffle files of a written table, so they are freed at once. With
    batch_bytes, Python workers get rows in batches of about so many bytes.
    """
    settings = table.sparkSession.conf
    wanted = {_FREE_SHUFFLES: "true"} | ({_BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {name: settings.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            settings.set(name, value)
        table.write.parquet(path)
    finally:
        for name, value in before.items():
            settings.set(name, value)
    return table.sparkSession.read.parquet(path)


class Scratch:
    """Tables that one run stores in its own new folder, and removes once no later step reads them."""

    def __init__(self, folder: str, batch_bytes: int | None = None):
        self.folder = folder
        self.batch_bytes = batch_bytes
        self.made: set[str] = set()

    def store(self, table: DataFrame, name: str) -> DataFrame:
        result = stored(table, f"{self.folder}/{name}", self.batch_bytes)
        self.made.add(name)
        return result

    def remove(self, spark: SparkSession, *names: str) -> None:
        """Remove tables that this object has stored; it knows no others."""
        for name in self.made.intersection(names):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.made.remove(name)


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of the edges a, b; component is the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger neighbours, then
    its smaller ones, to the smallest node it sees. Each step is one grouped minimum and one
    join, so no node's neighbours are gathered in one place, and the number of rounds grows
    with the logarithm of the graph's size. Rounds are written to the folder. No edges give no rows.
    """
    edges = edges.select("a", "b").filter("a <> b")
    state, turn = None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = stored(small.filter("a <> b").distinct(), f"{folder}/round={turn}")
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state or not now[0]:
            break
        state, turn = now, turn + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
