"""Exact top-k search by inner product, with bounds that skip most vectors.

Candidates are processed from the longest down. A query stops when its length times the
candidates' length cannot reach its k-th best score any more. Before that, vectors are
rotated so that their first coordinates carry most of their length; the partial sum over
those, plus the product of what is left of both lengths (Cauchy-Schwarz), bounds each score
from above. Only pairs whose bound reaches the k-th best score are computed in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

#: Vectors the rotation is fitted on, and longest vectors that give each query its first bound. Neither changes a result.
FIT_VECTORS = 10_000
HEAD_VECTORS = 1_000
#: Queries per pass over the candidates, and candidates per step.
QUERIES_PER_PASS = 50_000
STEP = 2_048
#: Queries that meet a step's candidates together, which bounds the score matrix.
QUERY_STEP = 1_024
#: Share of pairs left by the bounds from which one matrix product is cheaper than single scores.
DENSE_SHARE = 1 / 32
_ROUNDING = 1e-6


@dataclass
class Vectors:
    """Ids and integer coordinates of some vectors."""

    ids: np.ndarray
    codes: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.sqrt((self.codes * self.codes).sum(axis=1))


def _from_batch(batch: pa.RecordBatch) -> Vectors:
    codes = np.asarray(batch.column(1).flatten(), dtype=np.float64)
    return Vectors(np.asarray(batch.column(0)), codes.reshape(len(batch), -1))


def _collected(rows: DataFrame) -> Vectors:
    """A bounded number of rows brought to the driver."""
    table = rows.toArrow().combine_chunks()
    return _from_batch(table.to_batches()[0]) if len(table) else Vectors(np.zeros(0, np.int64), np.zeros((0, 1)))


@dataclass
class Queries:
    """Queries of one pass with their rotation and the best rows found so far, best first."""

    vectors: Vectors
    rotation: np.ndarray
    k: int

    def __post_init__(self) -> None:
        n = len(self.vectors.ids)
        self.partial = max(1, self.rotation.shape[1] // 4)
        self.scores = np.full((n, self.k), -np.inf)
        self.found = np.full((n, self.k), np.iinfo(np.int64).max)
        turned = self.vectors.codes @ self.rotation
        self.head = turned[:, : self.partial]
        self.rest = np.sqrt((turned[:, self.partial :] ** 2).sum(axis=1))
        self.lengths = self.vectors.lengths

    def meet(self, candidates: Vectors) -> bool:
        """Take the candidates' scores into account; false if none of them, nor any shorter one, can matter."""
        lengths = candidates.lengths
        worst = self.scores[:, -1] - _ROUNDING * (1 + np.abs(self.scores[:, -1]))
        live = np.flatnonzero(self.lengths * lengths.max() >= worst)
        if not len(live):
            return False
        turned = candidates.codes @ self.rotation
        rest = np.sqrt((turned[:, self.partial :] ** 2).sum(axis=1))
        for first in range(0, len(live), QUERY_STEP):
            self._meet_some(live[first : first + QUERY_STEP], worst, candidates, turned, rest)
        return True

    def _meet_some(self, live: np.ndarray, worst: np.ndarray, candidates: Vectors, turned: np.ndarray, rest: np.ndarray) -> None:
        bound = self.head[live] @ turned[:, : self.partial].T + self.rest[live, None] * rest * (1 + _ROUNDING)
        query, row = np.nonzero(bound >= worst[live, None])
        if len(query) > DENSE_SHARE * bound.size:
            scores = (self.vectors.codes[live] @ candidates.codes.T)[query, row]
        else:
            scores = np.einsum("ij,ij->i", self.vectors.codes[live[query]], candidates.codes[row])
        query = live[query]
        other = self.vectors.ids[query] != candidates.ids[row]
        query, row, scores = query[other], row[other], scores[other]
        touched = np.unique(query)
        every = np.concatenate((np.repeat(touched, self.k), query))
        scores = np.concatenate((self.scores[touched].ravel(), scores))
        ids = np.concatenate((self.found[touched].ravel(), candidates.ids[row]))
        order = np.lexsort((ids, -scores, every))
        first = np.searchsorted(every[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[touched], self.found[touched] = scores[best], ids[best]


def _search(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Best candidates of one partition, which arrives longest first, for every query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, rotation, k, least = shared.value
        queries = Queries(vectors, rotation, k)
        # Scores below the known k-th best are of no use; equal ones may win by their id.
        queries.scores[:] = least[:, None]
        for batch in batches:
            candidates = _from_batch(batch)
            if not all(queries.meet(Vectors(candidates.ids[i : i + STEP], candidates.codes[i : i + STEP]))
                       for i in range(0, len(batch), STEP)):
                break
        query, place = np.nonzero(queries.found != np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays(
            [pa.array(vectors.ids[query]), pa.array(queries.found[query, place]), pa.array(queries.scores[query, place].astype(np.int64))],
            names=["query_id", "vec_id", "score"])
    return search


def _query_blocks(queries: DataFrame) -> Iterator[Vectors]:
    ids, codes = [], []
    for row in queries.toLocalIterator():
        ids.append(row[0])
        codes.append(row[1])
        if len(ids) == QUERIES_PER_PASS:
            yield Vectors(np.array(ids), np.array(codes, np.float64))
            ids, codes = [], []
    if ids:
        yield Vectors(np.array(ids), np.array(codes, np.float64))


def integer_vectors(table: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """vec_id and codes, floor(scale * x) for each coordinate, of the rows that can take part."""
    vectors = table.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v"))
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False)) & (F.size("v") > 0))
    return vectors.select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("codes"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of every query: query_id, rank, vec_id, score; ties go to the smaller vec_id.

    Both tables have vec_id and codes (whole numbers as doubles, all of one length); a query
    is not compared with rows of its own id. Sums stay exact below 2 ** 53. Queries go to
    the candidates in blocks of bounded size, one pass each. Repeated queries count once,
    repeated candidates each time. Without queries or candidates there are no rows.
    """
    spark = vectors.sparkSession
    length = F.aggregate("codes", F.lit(0.0), lambda total, x: total + x * x)
    head = _collected(vectors.orderBy(length.desc(), "vec_id").limit(HEAD_VECTORS))
    sample = _collected(vectors.limit(FIT_VECTORS))
    rotation = np.linalg.svd(sample.codes.T @ sample.codes)[0]
    ordered = (vectors.withColumn("length", length).repartitionByRange(F.col("length").desc(), "vec_id")
               .sortWithinPartitions(F.col("length").desc(), "vec_id").select("vec_id", "codes"))
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for block in _query_blocks(queries.dropDuplicates(["vec_id"])):
        first = Queries(block, rotation, k)
        first.meet(head)
        shared = spark.sparkContext.broadcast((block, rotation, k, first.scores[:, -1]))
        found = found.union(ordered.mapInArrow(_search(shared), found.schema))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best rows of a dataset's embeddings for each row whose vec_id is divisible by 50."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), 256, "vec_id", "embedding")
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)
