"""Passages of benchmark items inside training documents.

A phrase is a window of consecutive words of an item. Each shard of documents gets an
FM-index over the words that benchmark items use; phrases are searched in it, their
occurrences located, and overlapping ones merged into spans. The documents never move:
the phrases go to them, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.fm_index import FMIndex
from starloom.llm.words import (ALPHANUMERIC, LOWER, TextBlock, lower_word_hashes, ragged_positions, span_hashes,
                                text_blocks, word_spans)
from starloom.sources.tables import read_table

WINDOW = 10
#: Item words per broadcast block, and text bytes per shard index, which takes several times that in a Python worker.
BLOCK_WORDS = 1_000_000
SHARD_BYTES = 4 << 20


@dataclass
class Phrases:
    """Distinct windows of some items, written in codes of their own vocabulary (from 1)."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    items: list[str | None]
    item_of: np.ndarray
    item_starts: np.ndarray


def _phrases(items: list[str | None], words: list[np.ndarray], window: int) -> Phrases:
    hashes = np.concatenate(words)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    sizes = np.array([len(w) for w in words])
    lengths = np.minimum(sizes, window)
    counts = np.where(sizes > 0, sizes - lengths + 1, 0)
    owner = np.repeat(np.arange(len(items)), counts)
    starts = ragged_positions(np.cumsum(sizes) - sizes, counts)
    columns = starts[:, None] + lengths[owner][:, None] - window + np.arange(window)
    inside = np.arange(window) >= window - lengths[owner][:, None]
    rows = np.where(inside, codes[np.where(inside, columns, 0)] + 1, 0).astype(np.int32)
    distinct, phrase = np.unique(rows, axis=0, return_inverse=True)
    order = np.argsort(phrase, kind="stable")
    return Phrases(vocabulary, distinct, (distinct > 0).sum(axis=1), items, owner[order],
                   np.searchsorted(phrase[order], np.arange(len(distinct) + 1)))


def phrase_blocks(benchmark: DataFrame, window: int = WINDOW, max_words: int = BLOCK_WORDS,
                  id_column: str = "item_id", text_column: str = "text") -> Iterator[Phrases]:
    """The items' phrases in blocks of about max_words words, read one after another."""
    items, words, total = [], [], 0
    for row in benchmark.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        for block in text_blocks(pa.array([row[1]], pa.string())):
            hashes, _ = lower_word_hashes(block, ALPHANUMERIC)
            if len(hashes):
                items.append(row[0])
                words.append(hashes)
                total += len(hashes)
        if total >= max_words:
            yield _phrases(items, words, window)
            items, words, total = [], [], 0
    if items:
        yield _phrases(items, words, window)


class Shard:
    """Documents indexed together, and what was found in them."""

    def __init__(self, blocks: list[TextBlock]):
        found = [word_spans(b, ALPHANUMERIC) for b in blocks]
        self.hashes = np.concatenate([span_hashes(LOWER[b.data], s, e) for b, (s, e, _) in zip(blocks, found)])
        self.first_bytes = np.concatenate([s for s, _, _ in found])
        self.last_bytes = np.concatenate([e for _, e, _ in found])
        self.n_words = np.concatenate([np.diff(bounds) for _, _, bounds in found])
        self.document = np.repeat(np.arange(len(self.n_words)), self.n_words)
        self.hit = np.zeros(len(self.hashes) + 1, np.int64)
        self.pairs: list[tuple[np.ndarray, list[str]]] = []

    def search(self, phrases: Phrases) -> None:
        """Mark the words that occurrences cover and note which items occur where.

        Runs of item words shorter than the shortest phrase cannot hold one and stay out of the index.
        """
        code = np.searchsorted(phrases.vocabulary, self.hashes)
        code[code == len(phrases.vocabulary)] = 0
        word = np.flatnonzero(phrases.vocabulary[code] == self.hashes)
        if not len(word):
            return
        breaks = np.concatenate((np.ones(1, bool), (np.diff(word) != 1) | (np.diff(self.document[word]) != 0)))
        run = np.cumsum(breaks) - 1
        kept = np.bincount(run)[run] >= phrases.lengths.min()
        word, breaks = word[kept], breaks[kept]
        if not len(word):
            return
        place = np.arange(len(word)) + np.cumsum(breaks)
        text = np.zeros(place[-1] + 2, np.int32)
        text[place] = code[word] + 1
        phrase, at = FMIndex(text).occurrences(phrases.codes, phrases.lengths)
        start = np.full(len(text), -1)
        start[place] = word
        start = start[at]
        np.add.at(self.hit, start, 1)
        np.add.at(self.hit, start + phrases.lengths[phrase], -1)
        n = len(phrases.lengths)
        found = np.unique(self.document[start] * n + phrase)
        counts = np.diff(phrases.item_starts)[found % n]
        owners = phrases.item_of[ragged_positions(phrases.item_starts[found % n], counts)]
        pairs = np.unique(np.repeat(found // n, counts) * len(phrases.items) + owners)
        self.pairs.append((pairs // len(phrases.items), [phrases.items[i] for i in pairs % len(phrases.items)]))

    def covered(self) -> np.ndarray:
        """Whether each word lies in an occurrence."""
        return np.cumsum(self.hit[:-1]) > 0

    def items(self) -> list[list[str]]:
        """Ids of the items found in each document; items without an id are left out."""
        out: list[list[str]] = [[] for _ in self.n_words]
        for documents, names in self.pairs:
            for document, name in zip(documents.tolist(), names):
                if name is not None:
                    out[document].append(name)
        return out

    def spans(self, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, first byte, last byte) of maximal stretches of covered words."""
        word = np.flatnonzero(covered)
        opens = np.concatenate((np.ones(1, bool), (np.diff(word) != 1) | (np.diff(self.document[word]) != 0)))[: len(word)]
        first = word[opens]
        last = word[np.append(np.flatnonzero(opens)[1:] - 1, len(word) - 1)] if len(word) else word
        return self.document[first], self.first_bytes[first], self.last_bytes[last]


def _shards(batches: Iterator[pa.RecordBatch], text_column: str) -> Iterator[tuple[list[pa.RecordBatch], list[TextBlock]]]:
    """Rows and their text blocks, gathered to about SHARD_BYTES of text."""
    rows, blocks, size = [], [], 0
    for batch in batches:
        for block in text_blocks(batch.column(text_column)):
            rows.append(batch.slice(block.first, len(block)))
            blocks.append(block)
            size += len(block.data)
            if size >= SHARD_BYTES:
                yield rows, blocks
                rows, blocks, size = [], [], 0
    if rows:
        yield rows, blocks


def _each_shard(phrases: list, text_column: str,
                result: Callable[[list[pa.RecordBatch], list[TextBlock], Shard], Iterator[pa.RecordBatch]]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, blocks in _shards(batches, text_column):
            shard = Shard(blocks)
            for part in phrases:
                shard.search(part.value)
            yield from result(rows, blocks, shard)
    return search


def _broadcast(spark: SparkSession, benchmark: DataFrame, window: int) -> list:
    return [spark.sparkContext.broadcast(block) for block in phrase_blocks(benchmark, window)]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items (ids found), spans (first and last byte, end exclusive).

    A word is hit when it lies in any occurrence of a phrase; an item shorter than the
    window is one phrase. NULL and empty texts have no words. An item without an id hits
    words but is not listed, and one that stands in several rows is listed once. An empty
    benchmark hits nothing.
    """
    def report(rows: list[pa.RecordBatch], blocks: list[TextBlock], shard: Shard) -> Iterator[pa.RecordBatch]:
        covered = shard.covered()
        document, first, last = shard.spans(covered)
        n = len(shard.n_words)
        bounds = np.searchsorted(document, np.arange(n + 1)).astype(np.int32)
        spans = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(
            [pa.array(first, pa.int64()), pa.array(last, pa.int64())], names=["first", "last"]))
        ids = pa.concat_arrays([r.column(0) for r in rows])
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(shard.n_words, pa.int64()), pa.array(np.bincount(shard.document[covered], minlength=n), pa.int64()),
             pa.array(shard.items(), pa.list_(pa.string())), spans], names=["doc_id", "n_words", "n_hit", "items", "spans"])

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(
        _each_shard(_broadcast(docs.sparkSession, benchmark, window), "text", report),
        f"doc_id {kind}, n_words long, n_hit long, items array<string>, spans array<struct<first: long, last: long>>",
    ).withColumn("items", F.array_distinct("items"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text") -> DataFrame:
    """The documents with every hit span cut out of the text, and all other columns as they were.

    A document that consists of hit words alone goes. Texts without hits, NULL ones too, stay as they are.
    """
    def clean(rows: list[pa.RecordBatch], blocks: list[TextBlock], shard: Shard) -> Iterator[pa.RecordBatch]:
        covered = shard.covered()
        document, first, last = shard.spans(covered)
        hits = np.bincount(shard.document[covered], minlength=len(shard.n_words))
        at = 0
        for batch, block in zip(rows, blocks):
            n = len(block)
            here = slice(*np.searchsorted(document, [at, at + n]))
            stays = (hits[at : at + n] == 0) | (hits[at : at + n] < shard.n_words[at : at + n])
            at += n
            if here.start < here.stop:
                edges = np.zeros(len(block.data) + 1, np.int8)
                edges[first[here]] += 1
                edges[last[here]] -= 1
                keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
                offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(keep)))[block.offsets]
                text = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(block.data[keep]))
                column = batch.schema.get_field_index(text_column)
                old = batch.column(column)
                text = pa.compute.if_else(old.is_valid(), text.cast(old.type), old)
                batch = batch.set_column(column, batch.schema.field(column), text).filter(pa.array(stays))
            yield batch

    return docs.mapInArrow(_each_shard(_broadcast(docs.sparkSession, benchmark, window), text_column, clean), docs.schema)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of a dataset folder.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted ids, comma-joined), contaminated.
    """
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
