"""Near-copy groups: an exact Jaccard join on word shingles.

Two documents link when the sets of their shingles are similar enough. The join finds all
links without comparing all documents:

* Texts with equal sets are one class from the start.
* Shingles are ordered from rare to frequent. Two similar sets share one of their first few
  shingles, so only those prefixes meet.
* Pairs that meet are dropped when their sizes, the places of the shared shingle, or the
  sizes of their parts show that they cannot share enough.
* What is left is compared in full, once per pair.

A shingle that many classes share does not bring all their pairs together at once. In a few
rounds each is compared with one of them; only those that stay in different components are
then compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.components import Scratch, connected_components, stored
from starloom.llm.words import NOT_SPACE, TextBlock, lower_word_hashes, mix, text_blocks
from starloom.sources.shared import run_folder
from starloom.sources.tables import read_table

#: Words and shingles are each counted by the first bits of their hashes: 2 ** 20 counters of 4 bytes,
#: whatever the size of the corpus. The smaller of a shingle's count and its rarest word's limits how
#: many texts hold it. Counts only decide the order, never the result.
COUNTER_BITS = 20
#: Counters travel in this many parts, so that tasks can add them up side by side.
COUNTER_PARTS = 16
_COUNTER_SHIFT = np.uint64(64 - COUNTER_BITS)
#: Rounds in which each set is compared with one other per shared shingle.
LEADER_ROUNDS = 2
_MULTIPLIERS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)]
#: Ids of documents to compare are broadcast up to this many (16 bytes each), and joined by a shuffle beyond.
MAX_BROADCAST_ROWS = 1_000_000
#: Bytes of texts or shingle sets that a Python worker gets at once. Two sets travel with each pair to compare, so
#: a limit in rows would let batches grow with the texts.
BATCH_BYTES = 4 << 20
#: Parts of the suffix filter. Where the sizes of two sets' parts differ in parity, the sets differ.
PARTS = 256
_PARITY = [f"parity_{k}" for k in range(PARTS // 64)]


@dataclass
class ShingleSets:
    """Distinct shingle hashes of some texts, ascending: those of text i are hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray

    def ids(self) -> np.ndarray:
        """A 64-bit id of each set, equal for equal sets."""
        sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate(mix(self.hashes ^ _MULTIPLIERS[0]), dtype=np.uint64)))
        return mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]]).view(np.int64)

    def parity(self) -> np.ndarray:
        """Whether each part of each set has an odd size, as bits of longs."""
        n = len(self.bounds) - 1
        part = np.repeat(np.arange(n), np.diff(self.bounds)) * PARTS + (self.hashes & np.uint64(PARTS - 1)).astype(np.int64)
        odd = np.bincount(part, minlength=n * PARTS).astype(np.uint8) & 1
        return np.packbits(odd.reshape(n, PARTS), axis=1).view(np.int64)


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> ShingleSets:
    for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
        hashes[first:last].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return ShingleSets(hashes[new], np.concatenate((np.zeros(1, np.int64), np.cumsum(new)))[bounds])


def shingle_sets(block: TextBlock, words: int, frequency: np.ndarray | None = None) -> ShingleSets:
    """The shingles of so many words of each text; a text with fewer words is one shingle.

    With frequencies (of words, then of shingles, by the first bits of their hashes, on a scale
    up to 255) the first byte of a shingle's hash is its own, so rare shingles come first.
    """
    hashes, bounds = lower_word_hashes(block, NOT_SPACE)
    counts = np.diff(bounds)
    shingles = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        factor = _MULTIPLIERS[k % 3] + np.uint64(2 * k)
        shingles[: len(hashes) - k] += mix(hashes[k:] * factor) if k < len(hashes) else np.uint64(0)
    keeps = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts) <= np.repeat(counts, counts) - words
    for i in np.flatnonzero((counts > 0) & (counts < words)).tolist():
        first, last = bounds[i], bounds[i + 1]
        keeps[first] = True
        shingles[first] = np.add.reduce(mix(hashes[first:last] * (_MULTIPLIERS[1] + np.arange(2, 2 * (last - first) + 2, 2, dtype=np.uint64))))
    kept = np.concatenate((np.zeros(1, np.int64), np.cumsum(keeps)))[bounds]
    shingles = mix(shingles[keeps])
    if frequency is not None:
        of_word = frequency[(hashes >> _COUNTER_SHIFT).astype(np.int64)]
        rarest = of_word.copy()
        for k in range(1, words):
            np.minimum(rarest[: len(hashes) - k], of_word[k:], out=rarest[: max(len(hashes) - k, 0)])
        short = np.repeat(counts < words, counts)
        rarest[short] = 0
        own = frequency[(shingles >> _COUNTER_SHIFT).astype(np.int64) + (1 << COUNTER_BITS)]
        shingles = (np.minimum(rarest[keeps], own).astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
    return _distinct(shingles, kept)


def _describe(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per document, and the task's counters in a few rows at the end."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(2 << COUNTER_BITS, np.uint32)
        names = ["doc_id", "n_shingles", "set_id", *_PARITY, "part", "counts"]
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = shingle_sets(block, words)
                sizes = np.diff(sets.bounds)
                hashes, _ = lower_word_hashes(block, NOT_SPACE)
                np.add.at(counters, (hashes >> _COUNTER_SHIFT).astype(np.int64), 1)
                np.add.at(counters, (sets.hashes >> _COUNTER_SHIFT).astype(np.int64) + (1 << COUNTER_BITS), 1)
                n = len(block)
                doc_ids = batch.column(0).slice(block.first, n)
                set_ids = pa.array(sets.ids(), mask=(sizes == 0) | np.asarray(doc_ids.is_null()))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(sizes, pa.int64()), set_ids, *map(pa.array, sets.parity().T), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)
        if counters.any():
            n = COUNTER_PARTS
            yield pa.RecordBatch.from_arrays(
                [*[pa.nulls(n, pa.int64())] * (3 + len(_PARITY)), pa.array(range(n), pa.int32()),
                 pa.array([part.tobytes() for part in np.split(counters, n)])], names=names)
    return describe


def _add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
    for part, counts in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()])], names=["part", "counts"])


def _frequencies(described: DataFrame) -> np.ndarray:
    """The added counters on a logarithmic scale of 0 to 255."""
    rows = (described.filter("part is not null").select("part", "counts").repartition(COUNTER_PARTS, "part")
            .mapInArrow(_add_counters, "part int, counts binary").collect())
    if not rows:
        return np.zeros(2 << COUNTER_BITS, np.uint8)
    counts = np.concatenate([np.frombuffer(r.counts, np.uint64) for r in sorted(rows)])
    return np.minimum(np.log2(counts + 1.0) * 8, 255).astype(np.uint8)


def _prefixes(words: int, percent: int, frequencies) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first shingles of each set that is new to the task: shingle, set_id, n, place."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                ids = shingle_sets(block, words).ids()
                sets = shingle_sets(block, words, frequencies.value)
                sizes = np.diff(sets.bounds)
                new = np.zeros(len(ids), bool)
                for i, key in enumerate(ids.tolist()):
                    if key not in seen:
                        seen.add(key)
                        new[i] = True
                lengths = np.where(new & (sizes > 0), sizes - -(-percent * sizes // 100) + 1, 0)
                owner = np.repeat(np.arange(len(ids)), lengths)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets.hashes[sets.bounds[owner] + place].view(np.int64)), pa.array(ids[owner]),
                     pa.array(sizes[owner].astype(np.int32)), pa.array(place.astype(np.int32))],
                    names=["shingle", "set_id", "n", "place"])
    return prefixes


def _may_share_enough(percent: int, first: bool) -> Column:
    """Length, positional and suffix filter for rows x and y that share a shingle.

    With first, rows pass only if the shingle may be the first that the sets share, so that what
    they share lies from there on; similar sets have such a shingle. Parts of different parity
    hold at least one shingle each that the sets do not share.
    """
    both = F.col("x.n").cast("long") + F.col("y.n")
    differing = reduce(add, (F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in _PARITY))
    before = F.lit(0) if first else F.least("x.place", "y.place")
    most = (before + F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))).cast("long")
    return ((100 * F.least("x.n", "y.n").cast("long") >= percent * F.greatest("x.n", "y.n").cast("long"))
            & ((100 + percent) * most >= percent * both)
            & ((100 + percent) * differing.cast("long") <= (100 - percent) * both))


def _members_may_share_enough(percent: int) -> Column:
    """The length and positional filters for the best case of any members of components p and q."""
    most = F.least("p.rest", "q.rest").cast("long")
    return ((100 * F.least("p.most", "q.most").cast("long") >= percent * F.greatest("p.least", "q.least").cast("long"))
            & ((100 + percent) * most >= percent * (F.col("p.least").cast("long") + F.col("q.least"))))


def _with_previous(members: DataFrame) -> DataFrame:
    """Members with the shingle that stands before theirs among the rows of their set."""
    return members.withColumn("previous", F.lag("shingle").over(Window.partitionBy("set_id").orderBy("place")))


def _may_be_first() -> Column:
    """Whether the shingle of rows x and y may be the first that their sets share: the ones before it differ.

    Texts with a passage in common share many shingles in a row, and would meet at each of them.
    """
    return F.coalesce(F.col("x.previous") != F.col("y.previous"), F.lit(True))


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs a < b of rows x and y that met."""
    return met.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def _contents(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The whole shingle set of each text, as bytes."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = shingle_sets(block, words)
                wanted = np.asarray(batch.column(0).slice(block.first, len(block)))
                bounds = sets.bounds.tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted), pa.array([sets.hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["set_id", "shingles"]).filter(pa.array(sets.ids() == wanted))
    return contents


def _compare(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(x, y)
                at[at == len(x)] = 0
                shared = int((x[at] == y).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return compare


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members with their components, without the shingles that one component has to itself."""
    placed = (members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    return placed.join(split.select("shingle"), "shingle")


def _ranked(apart: DataFrame, edges: DataFrame | None, turn: int) -> DataFrame:
    """Members with a rank; the highest of a shingle leads it.

    Sets with most links so far rank first: the text that others were copied from is closer to
    each copy than the copies are to each other. Hashes that change with each turn break ties.
    """
    low_bits = F.shiftrightunsigned(F.xxhash64("set_id", F.lit(turn)), 24)
    if edges is None:
        return apart.withColumn("rank", low_bits)
    links = edges.select(F.explode(F.array("a", "b")).alias("set_id")).groupBy("set_id").agg(F.count("*").alias("links"))
    high_bits = F.shiftleft(F.least(F.coalesce("links", F.lit(0)), F.lit((1 << 22) - 1)), 40)
    return apart.join(links, "set_id", "left").withColumn("rank", high_bits + low_bits).drop("links")


def near_copy_groups(docs: DataFrame, folder: str, percent: int = 80, words: int = 5,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links).

    Documents link when 100 * shared shingles >= percent * all shingles of the two. Texts
    without words, NULL ones too, have no shingles and link with nothing. Rows of one id are
    one document. Rows without an id keep their n_shingles, but link with nothing and have no
    component. Intermediate tables go to the folder, which must be new and on shared storage.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    described = stored(texts.mapInArrow(_describe(words), f"doc_id long, n_shingles long, set_id long, {', '.join(c + ' long' for c in _PARITY)}, part int, counts binary"),
                       f"{folder}/described", BATCH_BYTES)
    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(described))
    documents = described.filter("part is null").select("doc_id", "n_shingles", "set_id")

    spark, scratch = docs.sparkSession, Scratch(folder, BATCH_BYTES)
    prefixes = scratch.store(texts.filter("doc_id is not null").select("text").mapInArrow(
        _prefixes(words, percent, frequencies), "shingle long, set_id long, n int, place int"), "prefixes")
    # Stored before the join, so that the shuffle files of the two steps do not add up.
    shared = scratch.store(prefixes.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
                           .filter("low <> high").select("shingle"), "shared")
    parities = described.filter("set_id is not null").select("set_id", *_PARITY).dropDuplicates(["set_id"])
    members = scratch.store(prefixes.join(shared, "shingle").distinct().join(parities, "set_id"), "members")
    scratch.remove(spark, "prefixes", "shared")

    def links(pairs: DataFrame, step: str) -> DataFrame:
        """The pairs whose sets, read again from the texts of just these documents, are similar enough."""
        sets = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        wanted = scratch.store(documents.join(sets, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), f"{step}_wanted")
        small = wanted.count() <= MAX_BROADCAST_ROWS
        contents = scratch.store(texts.join(F.broadcast(wanted) if small else wanted, "doc_id").select("set_id", "text").mapInArrow(
            _contents(words), "set_id long, shingles binary"), f"{step}_contents")
        first = contents.select(F.col("set_id").alias("a"), F.col("shingles").alias("a_shingles"))
        second = contents.select(F.col("set_id").alias("b"), F.col("shingles").alias("b_shingles"))
        compared = pairs.join(first, "a").join(second, "b").select("a", "b", "a_shingles", "b_shingles")
        found = stored(compared.mapInArrow(_compare(percent), "a long, b long"), f"{folder}/{step}_links", BATCH_BYTES)
        scratch.remove(spark, f"{step}_wanted", f"{step}_contents")
        return found

    # A leader may be met by any shared shingle; later, one row for each pair is enough.
    meets_leader, meet = _may_share_enough(percent, first=False), _may_share_enough(percent, first=True) & _may_be_first()
    apart = members.withColumn("component", F.col("set_id"))
    tried = edges = None
    for turn in range(LEADER_ROUNDS):
        apart = _ranked(apart, edges, turn)
        leaders = apart.join(apart.groupBy("shingle").agg(F.max("rank").alias("rank")), ["shingle", "rank"])
        met = apart.alias("x").join(leaders.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                                    & (F.col("x.component") != F.col("y.component")) & meets_leader)
        pairs = _pairs(met)
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, f"{folder}/pairs_{turn}")
        found = links(pairs, f"leader_{turn}")
        tried, edges = (tried.union(pairs), edges.union(found)) if tried else (pairs, found)
        groups = connected_components(edges, f"{folder}/groups_{turn}")
        apart = _apart(members, groups)
        apart = scratch.store(_with_previous(apart) if turn == LEADER_ROUNDS - 1 else apart, f"apart_{turn}")
        scratch.remove(spark, f"apart_{turn - 1}")
    scratch.remove(spark, "members")

    # Sets that still share a shingle but not a component. Those alone in their component meet
    # all others directly; of two larger components, first the components meet and then their members.
    rest = F.col("n") - F.col("place")
    present = apart.groupBy("shingle", "component").agg(
        F.count("*").alias("size"), F.min("n").alias("least"), F.max("n").alias("most"), F.max(rest).alias("rest"))
    sized = apart.join(present.select("shingle", "component", "size"), ["shingle", "component"])
    same = F.col("x.shingle") == F.col("y.shingle")
    met = sized.alias("x").join(sized.filter("size = 1").alias("y"), same & meet & (F.col("x.component") != F.col("y.component"))
                                & ((F.col("x.size") > 1) | (F.col("x.component") < F.col("y.component"))))
    large = present.filter("size > 1")
    across = (large.alias("p")
              .join(large.alias("q"), (F.col("p.shingle") == F.col("q.shingle")) & (F.col("p.component") < F.col("q.component"))
                    & _members_may_share_enough(percent))
              .select("p.shingle", F.col("p.component").alias("one"), F.col("q.component").alias("two")))
    met_across = (across.alias("c")
                  .join(apart.alias("x"), (F.col("c.shingle") == F.col("x.shingle")) & (F.col("c.one") == F.col("x.component")))
                  .join(apart.alias("y"), (F.col("c.shingle") == F.col("y.shingle")) & (F.col("c.two") == F.col("y.component")) & meet))
    untried = _pairs(met).union(_pairs(met_across)).distinct().join(tried, ["a", "b"], "left_anti")
    untried = stored(untried, f"{folder}/untried")
    scratch.remove(spark, f"apart_{LEADER_ROUNDS - 1}")
    later = links(untried, "other")
    groups = connected_components(edges.union(later), f"{folder}/all_groups")

    classes = documents.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    classes = classes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    components = stored(classes.join(smallest, "component").select("set_id", "component_id"), f"{folder}/components")
    return (documents.join(components, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, folder: str, percent: int = 80, words: int = 5) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    Of several rows with one id, one stays. Documents without words or without an id all stay.
    """
    groups = stored(near_copy_groups(docs, folder, percent, words), f"{folder}/documents").filter("doc_id is not null")
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id")
    copies = groups.filter("doc_id <> component_id").select("doc_id")
    single = docs.join(copies.union(repeated).distinct(), "doc_id", "left_anti")
    merged = docs.join(repeated.join(copies, "doc_id", "left_anti"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.union(merged).select(docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the documents of a dataset folder: three-word shingles, similarity 0.9."""
    return near_copy_groups(read_table(spark, folder, "documents"), run_folder(spark, "near_copies"), percent=90, words=3)
