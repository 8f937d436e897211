"""Spelling variants: words one letter apart, and the frequent form each rare one stands for.

Every word generates its one-letter edits as hashes and asks small Bloom filters of the
vocabulary whether they may exist. Filters are built per word length, so an edit asks only
the words of its own length. Positive edits alone are spelled out and joined with the
vocabulary, which removes what the filters let through by mistake.

Filters are broadcast in rounds of at most BROADCAST_BYTES, whatever the vocabulary's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import stored
from starloom.llm.words import mix

#: Letters of a word: A-Z, a-z and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
#: Bytes of filters that are broadcast at once.
BROADCAST_BYTES = 64 << 20
#: Words of one length that share a filter; more words of that length get further filters.
WORDS_PER_FILTER = 1 << 20
#: Bits of filter per word, in blocks of 64 bits; each word sets up to four bits of one block.
_BITS_PER_WORD = 16
#: Edits hashed together.
_EDITS_AT_ONCE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def lower_ascii(word: Column) -> Column:
    """Lower-case A-Z and leave other letters."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(word.rlike("^[A-Za-z]*$"), F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def document_words(docs: DataFrame, shortest: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, word) for every run of at least that many letters in every text, A-Z in lower case.

    A NULL or empty text has no words. Rows of one id each give their words.
    """
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"([{LETTERS}]{{{shortest},}}+)"), F.lit(1))
    found = docs.select(F.col(id_column).alias("doc_id"), F.explode(runs).alias("word"))
    return found.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def count_words(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n) of the words with at least shortest letters and least occurrences."""
    return (words.filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= least))


def _codes(words: list[str], length: int) -> np.ndarray:
    """One row of code points per word of that length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64)


def _scales(length: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(length, _BASE, np.uint64))


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """(length, positions of the words of that length)."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


def _filter_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (mix(hashes ^ np.uint64(_BASE)) % np.uint64(parts)).astype(np.int64)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the bits it sets there."""
    mixed = mix(hashes)
    bits = np.zeros(mixed.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _hasher(parts: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for length, rows in _by_length(words):
                hashes = _codes([words[i] for i in rows.tolist()], length) @ _scales(length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), length, np.int32)), pa.array(_filter_part(hashes, parts[length]).astype(np.int32)),
                     pa.array(hashes.view(np.int64))], names=["length", "part", "hash"])
    return hash_words


def _build_filter(words: pa.Table) -> pa.Table:
    hashes = words["hash"].to_numpy().view(np.uint64)
    blocks = np.zeros(len(hashes) * _BITS_PER_WORD // 64 + 1, np.uint64)
    at, bits = _places(hashes, len(blocks))
    np.bitwise_or.at(blocks, at, bits)
    return pa.table({"length": words["length"][:1], "part": words["part"][:1], "blocks": pa.array([blocks.tobytes()])})


class _Filters:
    """The filters of one round; an edit that belongs to a filter of another round counts as absent."""

    def __init__(self, parts: dict[int, int], blocks: dict[tuple[int, int], bytes]):
        self.parts = parts
        self.blocks = {key: np.frombuffer(value, np.uint64) for key, value in blocks.items()}

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(hashes.shape, bool)
        parts = self.parts.get(length, 0)
        here = [part for part in range(parts) if (length, part) in self.blocks]
        of = _filter_part(hashes, parts) if here and parts > 1 else None
        for part in here:
            chosen = slice(None) if of is None else of == part
            blocks = self.blocks[length, part]
            at, bits = _places(hashes[chosen], len(blocks))
            found[chosen] = blocks[at] & bits == bits
        return found


def _neighbours(codes: np.ndarray, letters: np.ndarray, filters: _Filters) -> Iterator[tuple[int, int, int]]:
    """(word, position, letter) of edits that may be words; letter 0 deletes the position.

    A replacement only goes to a later letter, and nothing is inserted: the other word of the pair finds those.
    """
    length = codes.shape[1]
    scales = _scales(length)
    terms = codes * scales
    whole = terms.sum(axis=1, dtype=np.uint64)
    if filters.parts.get(length - 1):
        before = np.cumsum(terms, axis=1, dtype=np.uint64)
        shorter = before - terms + (whole[:, None] - before) * np.uint64(_BASE_INVERSE)
        fresh = np.ones(codes.shape, bool)
        fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
        rows, places = np.nonzero(filters.may_hold(length - 1, shorter) & fresh)
        yield from zip(rows.tolist(), places.tolist(), [0] * len(rows))
    for place in range(length):
        rows, new = np.nonzero(letters > codes[:, place, None])
        hashes = whole[rows] + (letters[new] - codes[rows, place]) * scales[place]
        hit = filters.may_hold(length, hashes)
        yield from zip(rows[hit].tolist(), [place] * int(hit.sum()), letters[new[hit]].tolist())


def _prober(filters: Broadcast, letters: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Filters(*filters.value)
        alphabet = np.array(sorted(map(ord, letters)), np.uint64)
        for batch in batches:
            words, counts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for length, rows in _by_length(words):
                step = max(1, _EDITS_AT_ONCE // (len(alphabet) + length))
                for start in range(0, len(rows), step):
                    some = rows[start : start + step].tolist()
                    found = [(some[row], place, letter) for row, place, letter in
                             _neighbours(_codes([words[i] for i in some], length), alphabet, known)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([words[i] for i, *_ in found], pa.string()), pa.array([counts[i] for i, *_ in found], pa.int64()),
                         pa.array([words[i][:at] + (chr(letter) if letter else "") + words[i][at + 1 :] for i, at, letter in found],
                                  pa.string())], names=["word", "n", "near"])
    return probe


def _rounds(filters: dict[int, int], words: dict[int, int], limit: int) -> Iterator[list[tuple[int, int]]]:
    """Filters (length, part) that fit into one broadcast together."""
    some, size = [], 0
    for length, parts in filters.items():
        bytes_each = words[length] // parts * _BITS_PER_WORD // 8 * 5 // 4 + 64
        for part in range(parts):
            if some and size + bytes_each > limit:
                yield some
                some, size = [], 0
            some.append((length, part))
            size += bytes_each
    if some:
        yield some


def near_words(vocabulary: DataFrame, broadcast_bytes: int = BROADCAST_BYTES, words_per_filter: int = WORDS_PER_FILTER) -> DataFrame:
    """(word, n, near, near_n): every pair of words that differ by one inserted, deleted or replaced letter, once.

    vocabulary holds distinct non-NULL words and their counts n, and should be a stored table.
    """
    spark = vocabulary.sparkSession
    words = {r.length: r.words for r in vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("words"))
             .orderBy("length").collect()}
    letters = "".join(r.letter for r in vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect())
    parts = {length: -(-count // words_per_filter) for length, count in words.items()}
    hashes = vocabulary.select("word").mapInArrow(_hasher(parts), "length int, part int, hash long")
    pairs = None
    for chosen in _rounds(parts, words, broadcast_bytes):
        wanted = F.struct("length", "part").isin([F.struct(F.lit(a).alias("length"), F.lit(b).alias("part")) for a, b in chosen])
        built = (hashes.filter(wanted) if len(chosen) < sum(parts.values()) else hashes).groupBy("length", "part").applyInArrow(
            _build_filter, "length int, part int, blocks binary").collect()
        filters = spark.sparkContext.broadcast((parts, {(r.length, r.part): bytes(r.blocks) for r in built}))
        found = vocabulary.select("word", "n").mapInArrow(_prober(filters, letters), "word string, n long, near string")
        pairs = found if pairs is None else pairs.union(found)
    if pairs is None:
        pairs = vocabulary.select("word", "n", F.col("word").alias("near")).limit(0)
    return pairs.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root): follow form after form to the last one. Each step doubles the distance covered."""
    roots, turn = stored(forms.select("word", F.col("form").alias("root")), f"{folder}/roots=0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        turn += 1
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                       f"{folder}/roots={turn}")


def group_variants(vocabulary: DataFrame, folder: str, times: int = 2, **limits: int) -> DataFrame:
    """Group the words of a vocabulary (word, n) by spelling.

    Columns: word, form, root, n, n_near, form_n. n_near counts the near words. form is the
    near word of largest n, ties going to the first in code-point order, if it occurs at least
    times as often as the word; else NULL. root is the last word reached from form to form, or
    the word itself. A NULL word is left out, and an empty vocabulary gives no rows.
    Intermediate tables stay in the folder.
    """
    vocabulary = stored(vocabulary.filter("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), f"{folder}/vocabulary")
    pairs = stored(near_words(vocabulary, **limits), f"{folder}/pairs")
    sides = (pairs.union(pairs.select("near", "near_n", "word", "n"))
             .union(vocabulary.select("word", "n", F.lit(None).cast("string"), F.lit(None).cast("long"))))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    counted = sides.groupBy("word").agg(F.first("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    counted = stored(counted.select("word", "n", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                                    F.when(is_form, -F.col("best.less")).alias("form_n")), f"{folder}/forms")
    roots = _last_forms(counted.filter("form IS NOT NULL"), folder)
    return counted.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
