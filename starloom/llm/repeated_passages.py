"""Repeated passages: every byte inside a string of LENGTH bytes that an earlier document also holds.

The strings that start at each byte of the corpus (its suffixes, cut at LENGTH) are put in order by
a radix sort: one pass per eight bytes, most significant first. Groups that hold one document
only are dropped after every pass. After the last pass, equal groups are exactly the repeated strings.

To keep most suffixes from being moved at all, each one is known by the 20-byte string of smallest
hash inside it, its anchor. Equal suffixes have equal anchors, and about 15 neighbours share one.
So tasks first find the anchors that occur in several documents, and then bring together the
texts around those alone. Hashes only choose what is compared; bytes decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import stored
from starloom.llm.words import mix, ragged_positions, text_blocks
from starloom.sources.shared import run_folder
from starloom.sources.tables import read_table

#: Bytes of a string that counts as repeated.
LENGTH = 50
#: Bytes of an anchor.
_ANCHOR = 20
#: Text bytes per block; blocks hold whole texts.
BLOCK_BYTES = 1 << 20
#: Text bytes per group of anchors, and per group of texts around anchors.
ANCHOR_TEXT, CONTEXT_TEXT = 16 << 20, 4 << 20
#: Anchors in more blocks than this have the suffixes around them dealt out one by one.
FREQUENT_BLOCKS = 1000
#: Suffixes whose anchors are found together.
_SLICE = 1 << 19
_POSITION_BITS = 20
#: Turns in which a group's strings are compared.
_TURNS = 16
_NULL_ID = np.iinfo(np.int64).min
_Batches = Iterator[pa.RecordBatch]


def _squeeze(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values), codec="zstd", asbytes=True)


def _expand(data: bytes, n_bytes: int, dtype: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, decompressed_size=n_bytes, codec="zstd", asbytes=True), dtype)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each place, as a number that sorts like them."""
    return np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))


def earlier_equals(data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each start: does a smaller owner hold the same length bytes? data ends with seven spare bytes or more."""
    words, found = _eight_bytes(data), np.zeros(len(starts), bool)
    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, length, 8):
        if not len(rows):
            break
        digit = words[starts[rows] + at].astype(np.uint64) >> np.uint64(8 * max(0, at + 8 - length))
        order = np.lexsort((digit, group)) if at else np.argsort(digit)
        rows, group, digit = rows[order], group[order], digit[order]
        new = np.ones(len(rows), bool)
        new[1:] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        first = np.flatnonzero(new)
        own = owners[rows]
        least = np.minimum.reduceat(own, first)
        several = least < np.maximum.reduceat(own, first)
        group = np.cumsum(new) - 1
        kept = several[group]
        rows, group = rows[kept], group[kept]
    if len(rows):
        found[rows] = owners[rows] > least[group]
    return found


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(place of its anchor for the string at each start, hash of the anchor at each place).

    The anchor depends on the string's bytes alone. data ends with spare bytes.
    """
    words = _eight_bytes(data)
    places = len(data) - _ANCHOR - 8
    hashes = words[:places].astype(np.uint64)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    hashes += words[8 : places + 8]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    hashes += words[12 : places + 12]
    hashes = mix(hashes)
    width = length - _ANCHOR + 1
    starts = places - width + 1
    chosen = np.empty(starts, np.int64)
    low = np.uint64((1 << _POSITION_BITS) - 1)
    for begin in range(0, starts, _SLICE):
        part = hashes[begin : min(begin + _SLICE, starts) + width - 1] & ~low
        part |= low - np.arange(len(part), dtype=np.uint64)
        span = 1
        while span * 2 <= width:
            part = np.minimum(part[:-span], part[span:])
            span *= 2
        if span < width:
            part = np.minimum(part[: len(part) - (width - span)], part[width - span :])
        chosen[begin : begin + len(part)] = begin + (low - (part & low)).astype(np.int64)
    return chosen, hashes


class _Block:
    """Some texts with the contexts of their anchors: runs of neighbouring strings that share one."""

    def __init__(self, row: dict, length: int):
        self.row = row
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.offsets = np.frombuffer(row["offsets"], np.int64)
        self.data = np.concatenate((_expand(row["data"], row["n_bytes"], np.uint8), np.zeros(length + 16, np.uint8)))
        room = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(row["n_bytes"])
        starts = np.flatnonzero(room >= length)
        anchor, hashes = _anchors(self.data, length)
        anchor = anchor[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(new)
        self.starts = starts[first]
        self.counts = np.diff(np.append(first, len(starts)))
        # Anchors have small hashes by choice; mixed again, they spread evenly over groups.
        self.hashes = mix(hashes[anchor[first]])
        self.texts = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.owners = self.ids[self.texts]


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _packer(block_bytes: int) -> Callable[[_Batches], _Batches]:
    def pack(batches: _Batches) -> _Batches:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(batch.column(1), block_bytes):
                ids = np.asarray(batch.column(0).slice(block.first, len(block)).fill_null(_NULL_ID))
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "ids": ids.tobytes(), "offsets": block.offsets.tobytes(), "n_bytes": len(block.data),
                    "data": _squeeze(block.data)}])
                number += 1
    return pack


def _rows(batches: _Batches) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _ask(length: int, buckets: int) -> Callable[[_Batches], _Batches]:
    """Every block sends its distinct anchors to the groups that compare them."""
    def ask(batches: _Batches) -> _Batches:
        for row in _rows(batches):
            hashes = np.unique(_Block(row, length).hashes)
            cuts = np.searchsorted(_bucket(hashes, buckets), np.arange(buckets + 1))
            filled = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled.astype(np.int32)), pa.array(np.full(len(filled), row["block"])),
                 pa.array([hashes[cuts[b] : cuts[b + 1]].tobytes() for b in filled], pa.binary())], names=["bucket", "block", "hashes"])
    return ask


def _answer(frequent: int) -> Callable[[pa.Table], pa.Table]:
    """Tells each block in how many blocks its anchors occur: 0 for this one only, 1 for several, 2 for more than frequent."""
    def answer(asked: pa.Table) -> pa.Table:
        sent = [np.frombuffer(hashes.as_buffer(), np.uint64) for hashes in asked["hashes"]]
        known, counts = np.unique(np.concatenate(sent), return_counts=True)
        kinds = (counts > 1).astype(np.uint8) + (counts > frequent)
        return pa.table({"block": asked["block"], "bucket": asked["bucket"],
                         "kinds": pa.array([_squeeze(kinds[np.searchsorted(known, hashes)]) for hashes in sent], pa.binary()),
                         "n": pa.array([len(hashes) for hashes in sent], pa.int32())})
    return answer


def _repeated_runs(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Runs of count neighbouring strings that a smaller owner has as a whole."""
    found = np.zeros(len(starts), bool)
    for count in np.unique(counts).tolist():
        same = np.flatnonzero(counts == count)
        found[same] = earlier_equals(data, starts[same], owners[same], count + length - 1)
    return found


def _repeated_strings(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, owners: np.ndarray,
                      length: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, run) of the single strings in runs that a smaller owner has.

    Strings are dealt by their first eight bytes and compared in turns, which bounds the memory.
    """
    strings = ragged_positions(starts, counts).astype(np.int32)
    of = np.repeat(np.arange(len(starts), dtype=np.int32), counts)
    turn = (mix(_eight_bytes(data)[strings].astype(np.uint64)) % np.uint64(_TURNS)).astype(np.uint8)
    found = []
    for i in range(_TURNS):
        some = np.flatnonzero(turn == i)
        found.append(some[earlier_equals(data, strings[some], owners[of[some]], length)])
    found = np.concatenate(found)
    return strings[found].astype(np.int64), of[found]


def _send(length: int, buckets: int) -> Callable[[_Batches], _Batches]:
    """Every block sends the texts around shared anchors to the groups that compare them.

    Of runs with equal text in one block only those of the smallest owner are compared elsewhere; the
    others are repeated already, and travel as results.
    """
    def send(batches: _Batches) -> _Batches:
        for row in _rows(batches):
            block = _Block(row, length)
            known, which = np.unique(block.hashes, return_inverse=True)
            kinds = np.concatenate([_expand(a["kinds"], a["n"], np.uint8) for a in row["answers"] or ()] or [np.zeros(0, np.uint8)])
            low, high = np.full(len(known), np.iinfo(np.int64).max), np.full(len(known), _NULL_ID)
            np.minimum.at(low, which, block.owners)
            np.maximum.at(high, which, block.owners)
            kind = np.maximum(kinds, low < high)[which]
            one = np.flatnonzero(kind == 1)
            many = np.flatnonzero(kind == 2)
            starts = np.concatenate((block.starts[one], ragged_positions(block.starts[many], block.counts[many])))
            counts = np.concatenate((block.counts[one], np.ones(len(starts) - len(one), np.int64)))
            owners = np.concatenate((block.owners[one], np.repeat(block.owners[many], block.counts[many])))
            hashes = np.concatenate((block.hashes[one], _string_hashes(block.data, starts[len(one) :], length)))
            done = _repeated_runs(block.data, starts, counts, owners, length)
            yield _message(row["block"] % buckets, row["block"], starts[done], counts[done], owners[:0], block.data[:0])
            of = _bucket(hashes, buckets)
            of[done] = buckets
            order = np.argsort(of, kind="stable")
            cuts = np.searchsorted(of[order], np.arange(buckets + 1))
            for bucket in np.flatnonzero(np.diff(cuts)).tolist():
                some = order[cuts[bucket] : cuts[bucket + 1]]
                text = block.data[ragged_positions(starts[some], counts[some] + length - 1)]
                yield _message(bucket, row["block"], starts[some], counts[some], owners[some], text)
    return send


def _string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words, hashes = _eight_bytes(data), np.zeros(len(starts), np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words[starts + at].astype(np.uint64))
    return hashes


_MESSAGE = "bucket int, block long, n int, starts binary, counts binary, owners binary, n_bytes int, data binary"


def _message(bucket: int, block: int, starts: np.ndarray, counts: np.ndarray, owners: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int32()), pa.array([block], pa.int64()), pa.array([len(starts)], pa.int32()),
         pa.array([starts.astype(np.int32).tobytes()]), pa.array([counts.astype(np.uint8).tobytes()]),
         pa.array([_squeeze(owners)]), pa.array([len(data)], pa.int32()), pa.array([_squeeze(data)])],
        names=["bucket", "block", "n", "starts", "counts", "owners", "n_bytes", "data"])


def _compare(length: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the repeated strings among the texts sent to one group, and tells each block where its own are."""
    def compare(sent: pa.Table) -> pa.Table:
        rows = [row for row in sent.to_pylist() if row["n"]]
        results = [(row["block"], row["starts"], row["counts"]) for row in rows if not row["n_bytes"]]
        rows = [row for row in rows if row["n_bytes"]]
        if rows:
            joined = lambda name, dtype: np.concatenate([np.frombuffer(row[name], dtype) for row in rows]).astype(np.int64)
            places, counts = joined("starts", np.int32), joined("counts", np.uint8)
            owners = np.concatenate([_expand(row["owners"], row["n"] * 8, np.int64) for row in rows])
            data = np.concatenate([_expand(row["data"], row["n_bytes"], np.uint8) for row in rows] + [np.zeros(8, np.uint8)])
            source = np.repeat(np.arange(len(rows)), [row["n"] for row in rows])
            sizes = counts + length - 1
            starts = np.cumsum(sizes) - sizes
            whole = _repeated_runs(data, starts, counts, owners, length)
            rest = np.flatnonzero(~whole)
            strings, of = _repeated_strings(data, starts[rest], counts[rest], owners[rest], length)
            of = rest[of]
            at = np.concatenate((places[whole], places[of] + strings - starts[of]))
            run = np.concatenate((counts[whole], np.ones(len(of), np.int64)))
            source = np.concatenate((source[whole], source[of]))
            order = np.argsort(source, kind="stable")
            cuts = np.searchsorted(source[order], np.arange(len(rows) + 1))
            for i in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[i] : cuts[i + 1]]
                results.append((rows[i]["block"], at[own].astype(np.int32).tobytes(), run[own].astype(np.uint8).tobytes()))
        return pa.table({"block": pa.array([r[0] for r in results], pa.int64()), "starts": pa.array([r[1] for r in results], pa.binary()),
                         "counts": pa.array([r[2] for r in results], pa.binary())})
    return compare


_RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def _cut(length: int) -> Callable[[_Batches], _Batches]:
    """Cuts the repeated bytes out of a block's texts."""
    def cut(batches: _Batches) -> _Batches:
        for row in _rows(batches):
            data, offsets = _expand(row["data"], row["n_bytes"], np.uint8), np.frombuffer(row["offsets"], np.int64)
            change = np.zeros(len(data) + 1, np.int32)
            for found in row["found"] or ():
                starts = np.frombuffer(found["starts"], np.int32).astype(np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + np.frombuffer(found["counts"], np.uint8) + length - 1, -1)
            removed = np.cumsum(change[:-1]) > 0
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            before, after = np.append(False, removed), np.append(removed, False)
            opens = np.flatnonzero(after & (~before | edge))
            closes = np.flatnonzero(before & (~after | edge))
            text = np.searchsorted(offsets, opens, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(opens - offsets[text]), pa.array(closes - offsets[text])], names=["start", "end"])
            left = np.append(0, np.cumsum(~removed))[offsets]
            ids = np.frombuffer(row["ids"], np.int64)
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(left), pa.py_buffer(data[~removed])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == _NULL_ID), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(ids) + 1)).astype(np.int32)), spans),
                 kept.cast(pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])
    return cut


def remove_repeated_passages(docs: DataFrame, folder: str, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text",
                             frequent_blocks: int = FREQUENT_BLOCKS, context_text: int = CONTEXT_TEXT,
                             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove from every text the bytes inside strings of length bytes that a text of smaller id holds too.

    Columns: doc_id, n_bytes, removed (maximal runs of removed bytes, end excluded), kept (the other
    bytes; a cut may fall inside a character). Texts are compared as UTF-8 bytes as they came in, never
    across texts, and strings may overlap. Repeats inside one text stay. Rows of equal ids stand for
    one document: they remove nothing from each other. A NULL id is smaller than any other. A NULL
    text is empty. One row comes back per row, none for an empty table. length is 32 to 250.
    Intermediate tables stay in the folder.
    """
    if not 32 <= length <= 250:
        raise ValueError("length must be 32 to 250")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    blocks = stored(texts.mapInArrow(_packer(block_bytes), "block long, ids binary, offsets binary, n_bytes long, data binary"), f"{folder}/blocks")
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    anchor_groups, groups = max(1, math.ceil(total / ANCHOR_TEXT)), max(1, math.ceil(total / context_text))
    asked = blocks.mapInArrow(_ask(length, anchor_groups), "bucket int, block long, hashes binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer(frequent_blocks), "block long, bucket int, kinds binary, n int")
    answers = stored(answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "kinds", "n"))).alias("answers")),
                     f"{folder}/anchors")
    sent = blocks.join(answers, "block", "left").mapInArrow(_send(length, groups), _MESSAGE)
    found = sent.groupBy("bucket").applyInArrow(_compare(length), "block long, starts binary, counts binary")
    found = stored(found.groupBy("block").agg(F.collect_list(F.struct("starts", "counts")).alias("found")), f"{folder}/found")
    return blocks.join(found, "block", "left").mapInArrow(_cut(length), _RESULT)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of a dataset folder repeats earlier ones, and a digest of what is left.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    result = remove_repeated_passages(read_table(spark, folder, "documents"), run_folder(spark, "repeated_passages"))
    return result.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                         F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
