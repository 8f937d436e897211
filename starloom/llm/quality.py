"""Text quality by a factorisation machine.

A text's features are its words, hashed into a fixed number of columns, statistics of its
structure, and its recorded length. Besides a weight, every feature has a short vector, and
each pair of features adds the product of their vectors. The sum over all pairs equals half
the square of the summed vectors less the sum of their squares, so scoring takes time in
proportion to the features, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import NOT_SPACE, TextBlock, byte_class, lower_word_hashes, text_blocks
from starloom.sources.tables import read_table

WORD_COLUMNS = 2_048
FACTORS = 8
#: Labelled texts used for training at most; those with the smallest hashes of their ids are taken.
MAX_EXAMPLES = 4_000
STEPS = 150
LEARNING_RATE = 0.05
DECAY = 1e-4
THRESHOLD = 0.3

#: Byte classes whose shares describe a text's structure.
_SHARES = (byte_class([(0x41, 0x5A)]), byte_class([(0x30, 0x39)]), byte_class([(0x20, 0x20)]), byte_class([(0x0A, 0x0A)]),
           byte_class([(0x2C, 0x2C), (0x2E, 0x2E)]), byte_class([(0x21, 0x21), (0x3F, 0x3F)]),
           byte_class([(0x22, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E)]),
           byte_class([(0x80, 0xFF)]))
STATISTICS = len(_SHARES) + 4
COLUMNS = WORD_COLUMNS + STATISTICS


@dataclass
class Features:
    """Sparse rows: text, column and value of every entry, ordered by text."""

    text: np.ndarray
    column: np.ndarray
    value: np.ndarray


def features(block: TextBlock, recorded: np.ndarray) -> Features:
    """Features of each text. recorded is the length its source gives, 0 if unknown."""
    hashes, bounds = lower_word_hashes(block, NOT_SPACE)
    n, sizes, words = len(block), np.diff(block.offsets), np.diff(bounds)
    key = np.repeat(np.arange(n), words) * WORD_COLUMNS + (hashes >> np.uint64(20)).astype(np.int64) % WORD_COLUMNS
    key, counts = np.unique(key, return_counts=True)
    text, value = key // WORD_COLUMNS, np.log1p(counts)
    norm = np.sqrt(np.bincount(text, value * value, minlength=n))
    columns = []
    for table in _SHARES:
        seen = np.concatenate((np.zeros(1, np.int32), np.cumsum(table[block.data], dtype=np.int32)))
        columns.append(np.diff(seen[block.offsets]) / np.maximum(sizes, 1) * 4)
    distinct = np.bincount(text, minlength=n) / np.maximum(np.minimum(words, WORD_COLUMNS), 1)
    columns += [np.log1p(sizes) / 10, np.log1p(recorded) / 10, distinct, sizes / np.maximum(words, 1) / 20]
    dense = np.minimum(np.stack(columns, axis=1), 4.0)
    text = np.concatenate((text, np.repeat(np.arange(n), STATISTICS)))
    column = np.concatenate((key % WORD_COLUMNS, np.tile(np.arange(WORD_COLUMNS, COLUMNS), n)))
    value = np.concatenate((value / norm[key // WORD_COLUMNS], dense.ravel()))
    order = np.argsort(text, kind="stable")
    return Features(text[order], column[order], value[order])


@dataclass
class FactorisationMachine:
    """Weights of a trained model."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: Features, n: int) -> np.ndarray:
        """The probability of label 1 for each of n texts."""
        total = self.bias + np.bincount(rows.text, self.weights[rows.column] * rows.value, minlength=n)
        for factor in self.factors.T:
            part = factor[rows.column] * rows.value
            total += (np.bincount(rows.text, part, minlength=n) ** 2 - np.bincount(rows.text, part * part, minlength=n)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(x: np.ndarray, y: np.ndarray) -> FactorisationMachine:
    """Fit by Adam steps on the log loss of all examples. The start is fixed, so equal rows give equal models."""
    # The last row of the parameters is the bias, whose column is 1 and whose factors stay 0.
    parameters = np.zeros((x.shape[1] + 1, 1 + FACTORS), np.float32)
    parameters[:-1, 1:] = np.random.default_rng(0).normal(0, 0.05, (x.shape[1], FACTORS))
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    squares = x * x
    for step in range(1, STEPS + 1):
        factors = parameters[:-1, 1:]
        sums = x @ factors
        total = parameters[-1, 0] + x @ parameters[:-1, 0] + (sums ** 2 - squares @ factors ** 2).sum(axis=1) / 2
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - y) / np.float32(len(y))
        gradient = np.zeros_like(parameters)
        gradient[:-1, 0] = x.T @ error
        gradient[:-1, 1:] = x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * factors
        gradient[:-1] += DECAY * parameters[:-1]
        gradient[-1, 0] = error.sum()
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        parameters -= LEARNING_RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(float(parameters[-1, 0]), parameters[:-1, 0].copy(), parameters[:-1, 1:].copy())


def _recorded(batch: pa.RecordBatch, block: TextBlock) -> np.ndarray:
    """The recorded lengths, which travel in the last column."""
    lengths = batch.column(batch.num_columns - 1).slice(block.first, len(block)).fill_null(0)
    return np.maximum(np.asarray(lengths, dtype=np.float64), 0)


def _example_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            rows = features(block, _recorded(batch, block))
            bounds = pa.array(np.searchsorted(rows.text, np.arange(len(block) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(block.first, len(block)), pa.ListArray.from_arrays(bounds, pa.array(rows.column.astype(np.int32))),
                 pa.ListArray.from_arrays(bounds, pa.array(rows.value.astype(np.float32)))], names=["label", "columns", "values"])


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> FactorisationMachine:
    """Train on labelled documents outside the held-out fifth.

    docs has doc_id, text and n_chars; labels has doc_id and quality (0, 1 or NULL). Ids only
    select and join rows. Without examples every text scores 0.5.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
    chosen = (known.groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    # At most max_examples short rows, so the broadcast is bounded.
    texts = docs.join(F.broadcast(chosen), "doc_id").select("label", "text", F.col("n_chars").cast("long").alias("recorded"))
    rows = texts.mapInArrow(_example_rows, "label int, columns array<int>, values array<float>").toArrow()
    if not len(rows):
        return FactorisationMachine(0.0, np.zeros(COLUMNS), np.zeros((COLUMNS, FACTORS)))
    x = np.zeros((len(rows), COLUMNS), np.float32)
    columns, values = rows.column("columns").combine_chunks(), rows.column("values").combine_chunks()
    x[np.repeat(np.arange(len(rows)), np.diff(columns.offsets)), columns.flatten()] = values.flatten()
    return train(x, np.asarray(rows.column("label"), dtype=np.float32))


def _with_recorded(docs: DataFrame) -> DataFrame:
    """The documents with their recorded lengths in a last column whose name no other has."""
    name = "_" * (1 + max(map(len, docs.columns), default=0))
    return docs.withColumn(name, F.col("n_chars").cast("long"))


def _each_scored(model, result: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                scores = model.value.scores(features(block, _recorded(batch, block)), len(block))
                yield result(batch.select(range(batch.num_columns - 1)).slice(block.first, len(block)), scores)
    return score


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add score, from 0 to 1: the higher, the likelier a text is of good quality.

    docs has text and n_chars. NULL texts count as empty and get the score of an empty text.
    A column named score is replaced. Nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("score")
    add = lambda batch, scores: pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])
    return _with_recorded(rows).mapInArrow(_each_scored(shared, add), rows.withColumn("score", F.lit(0.0)).schema)


def keep_good(docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns as they were."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    good = lambda batch, scores: batch.filter(pa.array(scores >= threshold))
    return _with_recorded(docs).mapInArrow(_each_scored(shared, good), docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of a dataset folder: doc_id, held_out, score, predicted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
