"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Byte offsets where tokens of both end cut a text into groups. What is known of a byte range is a
fragment: an open prefix of tokens before the first common end, closed groups, and an open suffix
after the last one. Two neighbouring fragments compose to one, in any bracketing, so very long
texts are encoded in pieces by different tasks and their fragments reduced as a tree.

Tokens of both sides that share bytes are linked. How many documents link two ids is counted over
the whole corpus and read back in parts of bounded size.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.components import stored
from starloom.llm.encoder import encoder_for
from starloom.llm.sentencepiece_codec import SPACE, parse_model
from starloom.llm.words import TextBlock, byte_class, ragged_positions, text_blocks
from starloom.sources.shared import run_folder
from starloom.sources.tables import read_table

#: Text bytes aligned together, and words remembered by one Python worker.
BLOCK_BYTES, MAX_WORDS = 1 << 20, 250_000
#: Texts of more bytes are encoded in pieces of about this size.
PIECE_BYTES = 64 << 10
#: Fragments composed by one step of the tree.
FAN = 16
#: Linked id pairs whose counts are broadcast at once.
PAIRS_AT_ONCE = 3_000_000
#: Bits of a document's number within a block, above those of a linked pair.
_PAIR_BITS = 40
_SPACE_BYTE = 0x20
#: Bytes that start a visible character for certain.
_VISIBLE = byte_class([(0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4)])
_Batches = Iterator[pa.RecordBatch]


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as letters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Side:
    """One tokenizer: ids of texts that bring their own leading space, and the bytes of each id."""

    def __init__(self, encode: Callable[[TextBlock], tuple[np.ndarray, np.ndarray]], spelled: list[bytes],
                 cuts: Callable[[np.ndarray], np.ndarray] | None):
        self.encode = encode
        self.cuts = cuts
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def __len__(self) -> int:
        return len(self.lengths)

    def rebuilds(self, block: TextBlock, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text: do the bytes of its ids give the text?"""
        lengths = self.lengths[ids]
        sizes = np.diff(np.append(0, np.cumsum(lengths))[bounds])
        same = sizes == np.diff(block.offsets)
        if not same.all():
            kept = np.repeat(same, np.diff(bounds))
            ids, lengths = ids[kept], lengths[kept]
        wanted = block.data if same.all() else block.data[np.repeat(same, np.diff(block.offsets))]
        given = self.bytes[ragged_positions(self.starts[ids], lengths)]
        if not np.array_equal(given, wanted):
            wrong = np.append(0, np.cumsum(given != wanted))
            ends = np.cumsum(sizes * same)
            same &= wrong[ends] == wrong[ends - sizes * same]
        return same


def _byte_side(tokenizer_json: str) -> _Side:
    encoder, letters = encoder_for(tokenizer_json, True), _byte_letters()
    encoder.max_words, tokenizer = MAX_WORDS, encoder.tokenizer
    added = tokenizer.get_added_tokens_decoder()
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    spelled = [name.encode() if i in added else bytes(letters[c] for c in name) for i, name in enumerate(names)]

    def cuts(data: np.ndarray) -> np.ndarray:
        return np.flatnonzero((data[:-1] == _SPACE_BYTE) & _VISIBLE[data[1:]])

    return _Side(encoder.encode, spelled, cuts if hasattr(encoder, "known") else None)


def _piece_side(model: bytes) -> _Side:
    proto = parse_model(model)
    rules = proto.normalizer_spec
    by_word = not (rules.precompiled_charsmap or rules.remove_extra_whitespaces) and not any(
        SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
    rules.add_dummy_prefix = False
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    spelled = [bytes([int(p.piece[3:5], 16)]) if p.type == 6 else p.piece.replace(SPACE, " ").encode() if p.type in (1, 4, 5) else b""
               for p in proto.pieces]

    def encode(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = block.data.tobytes(), block.offsets.tolist()
        found = processor.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])], num_threads=1)
        bounds = np.append(0, np.cumsum([len(ids) for ids in found], dtype=np.int64))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(bounds[-1])), bounds

    def cuts(data: np.ndarray) -> np.ndarray:
        return np.flatnonzero((data[1:] == _SPACE_BYTE) & (data[:-1] != _SPACE_BYTE)) + 1

    return _Side(encode, spelled, cuts if by_word else None)


@lru_cache(maxsize=1)
def _sides(tokenizer_json: str, model: bytes) -> tuple[_Side, _Side]:
    return _byte_side(tokenizer_json), _piece_side(model)


@lru_cache(maxsize=4)
def _digits(count: int) -> tuple[np.ndarray, np.ndarray]:
    """(decimal digits, number of digits) of 0 to count - 1."""
    text = np.arange(count).astype("S")
    width = text.dtype.itemsize
    digits = text.view(np.uint8).reshape(count, width)
    return digits, (digits > 0).sum(axis=1)


@dataclass
class Open:
    """Tokens whose groups are not known to be closed; starts are byte offsets in the text."""

    start_a: int = 0
    start_b: int = 0
    a: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    b: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    def __add__(self, other: Open) -> Open:
        return Open(self.start_a, self.start_b, np.append(self.a, other.a), np.append(self.b, other.b))


@dataclass
class Groups:
    """Closed groups: their text (each led by a semicolon) and linked pairs with how often each is linked."""

    text: bytes = b""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __add__(self, other: Groups) -> Groups:
        pairs, which = np.unique(np.append(self.pairs, other.pairs), return_inverse=True)
        times = np.bincount(which, np.append(self.times, other.times), len(pairs)).astype(np.int64)
        return Groups(self.text + other.text, self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups, pairs, times)


@dataclass
class Fragment:
    """What is known of a byte range. Without a common end (groups is None) all its tokens are in prefix."""

    prefix: Open
    groups: Groups | None = None
    suffix: Open | None = None


def align_tokens(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray, size_a: int, size_b: int,
                 cuts: np.ndarray) -> list[Groups]:
    """The groups of texts that follow each other; cuts are the texts' ends, which both sides share. Byte offsets start at 0."""
    marks = np.zeros(int(cuts[-1]) + 1, np.uint8)
    marks[ends_a] = 1
    marks[ends_b] += 2
    places = np.flatnonzero(marks)
    kind = marks[places].astype(np.int64)
    in_a, in_b, closes = kind & 1, kind >> 1, (kind == 3).astype(np.int64)
    group = np.cumsum(closes) - closes
    of_a, of_b = group[in_a == 1], group[in_b == 1]
    n_groups = int(closes.sum())
    pairs = ids_a[np.cumsum(in_a) - in_a].astype(np.int64) * size_b + ids_b[np.cumsum(in_b) - in_b]
    text = np.searchsorted(cuts, places)
    linked, times = np.unique(text << _PAIR_BITS | pairs, return_counts=True)
    per_text = np.searchsorted(linked, np.arange(len(cuts) + 1) << _PAIR_BITS)
    linked &= (1 << _PAIR_BITS) - 1

    a_until, b_until = np.searchsorted(of_a, np.arange(n_groups + 1)), np.searchsorted(of_b, np.arange(n_groups + 1))
    at_a = np.arange(len(ids_a)) + b_until[of_a]
    at_b = np.arange(len(ids_b)) + a_until[of_b + 1]
    tokens = np.empty(len(ids_a) + len(ids_b), np.int64)
    tokens[at_a], tokens[at_b] = ids_a, ids_b
    marks = np.full(len(tokens), ord(","), np.uint8)
    marks[at_a[a_until[:-1]]], marks[at_b[b_until[:-1]]] = ord(";"), ord("|")
    digits, widths = _digits(max(size_a, size_b))
    width = widths[tokens]
    starts = np.cumsum(width + 1) - width - 1
    written = np.empty(int((width + 1).sum()), np.uint8)
    written[starts] = marks
    for i in range(digits.shape[1]):
        some = width > i
        written[starts[some] + 1 + i] = digits[tokens[some], i]
    ends = places[closes == 1]
    groups_until = np.append(0, np.searchsorted(ends, cuts, side="right"))
    starts = np.append(starts, len(written))[a_until[groups_until] + b_until[groups_until]].tolist()
    a_at, b_at = a_until[groups_until], b_until[groups_until]
    raw = written.tobytes()
    return [Groups(raw[starts[i] : starts[i + 1]], int(a_at[i + 1] - a_at[i]), int(b_at[i + 1] - b_at[i]),
                   int(groups_until[i + 1] - groups_until[i]), linked[per_text[i] : per_text[i + 1]], times[per_text[i] : per_text[i + 1]])
            for i in range(len(cuts))]


def fragment(tokens: Open, a: _Side, b: _Side) -> Fragment:
    """Find the common ends in a stretch of tokens. A common start counts as one."""
    ends_a = tokens.start_a + np.append(0, np.cumsum(a.lengths[tokens.a]))
    ends_b = tokens.start_b + np.append(0, np.cumsum(b.lengths[tokens.b]))
    common, in_a, in_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    if not len(common):
        return Fragment(tokens)
    start, first_a, first_b, last_a, last_b = int(common[0]), in_a[0], in_b[0], in_a[-1], in_b[-1]
    groups = Groups()
    if len(common) > 1:
        groups = align_tokens(tokens.a[first_a:last_a], ends_a[first_a + 1 : last_a + 1] - start, tokens.b[first_b:last_b],
                              ends_b[first_b + 1 : last_b + 1] - start, len(a), len(b), common[-1:] - start)[0]
    return Fragment(Open(tokens.start_a, tokens.start_b, tokens.a[:first_a], tokens.b[:first_b]), groups,
                    Open(int(common[-1]), int(common[-1]), tokens.a[last_a:], tokens.b[last_b:]))


def compose(left: Fragment, right: Fragment, a: _Side, b: _Side) -> Fragment:
    """The fragment of two neighbouring byte ranges. The operation is associative."""
    middle = fragment((left.prefix if left.groups is None else left.suffix) + right.prefix, a, b)
    if middle.groups is None:  # only possible when neither side has a common end
        return middle
    before, after = left.groups or Groups(), right.groups or Groups()
    return Fragment(middle.prefix if left.groups is None else left.prefix, before + middle.groups + after,
                    middle.suffix if right.groups is None else right.suffix)


def _with_spaces(block: TextBlock) -> TextBlock:
    """Every text that is not empty, led by one more space."""
    filled = np.diff(block.offsets) > 0
    return TextBlock(block.first, np.insert(block.data, block.offsets[:-1][filled], _SPACE_BYTE),
                     block.offsets + np.append(0, np.cumsum(filled)))


_DOCUMENT = "doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups binary, pairs binary, times binary"


def _documents(ids: pa.Array, groups: list[Groups]) -> pa.RecordBatch:
    numbers = lambda name: pa.array([getattr(g, name) for g in groups], pa.int64())
    return pa.RecordBatch.from_arrays(
        [ids, numbers("n_a"), numbers("n_b"), numbers("n_groups"), pa.array([int(g.times.sum()) for g in groups], pa.int64()),
         pa.array([g.text[1:] for g in groups], pa.binary()),
         pa.array([np.diff(g.pairs, prepend=0).astype(np.uint32 if not len(g.pairs) or g.pairs[-1] < 1 << 32 else np.uint64).tobytes()
                   for g in groups], pa.binary()),
         pa.array([g.times.astype(np.uint32).tobytes() for g in groups], pa.binary())],
        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def _aligner(tokenizer: str, model: bytes) -> Callable[[_Batches], _Batches]:
    """Aligns whole texts. Texts that the ids of a side do not spell have no tokens."""
    def align(batches: _Batches) -> _Batches:
        a, b = _sides(tokenizer, model)
        for batch in batches:
            for texts in text_blocks(batch.column(1), BLOCK_BYTES):
                block = _with_spaces(texts)
                (ids_a, bounds_a), (ids_b, bounds_b) = a.encode(block), b.encode(block)
                usable = a.rebuilds(block, ids_a, bounds_a) & b.rebuilds(block, ids_b, bounds_b) & (np.diff(block.offsets) > 0)
                groups = [Groups()] * len(block)
                if usable.any():
                    ids_a, ids_b = ids_a[np.repeat(usable, np.diff(bounds_a))], ids_b[np.repeat(usable, np.diff(bounds_b))]
                    cuts = np.cumsum(np.diff(block.offsets)[usable])
                    found = align_tokens(ids_a, np.cumsum(a.lengths[ids_a]), ids_b, np.cumsum(b.lengths[ids_b]), len(a), len(b), cuts)
                    for i, one in zip(np.flatnonzero(usable).tolist(), found):
                        groups[i] = one
                yield _documents(batch.column(0).slice(block.first, len(block)), groups)
    return align


_PIECE = "doc_id {id}, text_no long, piece int, pieces int, start_a long, start_b long, text_a binary, text_b binary"


def _splitter(tokenizer: str, model: bytes, piece_bytes: int) -> Callable[[_Batches], _Batches]:
    """Cuts long texts near every piece_bytes, for each side at the next place that its tokens never cross."""
    def split(batches: _Batches) -> _Batches:
        sides, number = _sides(tokenizer, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in text_blocks(batch.column(1), 1):
                data = _with_spaces(texts).data
                wanted = np.arange(piece_bytes, len(data), piece_bytes)
                bounds = []
                for side in sides:
                    places = np.append(side.cuts(data) if side.cuts else np.zeros(0, np.int64), len(data))
                    bounds.append([0, *places[np.searchsorted(places, wanted)].tolist(), len(data)])
                number += 1
                for i, (a, a_end, b, b_end) in enumerate(zip(bounds[0], bounds[0][1:], bounds[1], bounds[1][1:])):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(texts.first, 1), pa.array([number]), pa.array([i], pa.int32()), pa.array([len(wanted) + 1], pa.int32()),
                         pa.array([a]), pa.array([b]), pa.array([data[a:a_end].tobytes()]), pa.array([data[b:b_end].tobytes()])],
                        names=["doc_id", "text_no", "piece", "pieces", "start_a", "start_b", "text_a", "text_b"])
    return split


_OPEN = "struct<start_a: long, start_b: long, a: binary, b: binary>"
_FRAGMENT = (f"doc_id {{id}}, text_no long, piece int, usable boolean, closed boolean, prefix {_OPEN}, suffix {_OPEN}, text binary, "
             "n_a long, n_b long, n_groups long, pairs binary, times binary")


def _to_row(doc_id: object, text_no: int, piece: int, usable: bool, part: Fragment) -> dict:
    pack = lambda o: o and {"start_a": o.start_a, "start_b": o.start_b, "a": o.a.tobytes(), "b": o.b.tobytes()}
    groups = part.groups or Groups()
    return {"doc_id": doc_id, "text_no": text_no, "piece": piece, "usable": usable, "closed": part.groups is not None,
            "prefix": pack(part.prefix), "suffix": pack(part.suffix), "text": groups.text, "n_a": groups.n_a, "n_b": groups.n_b,
            "n_groups": groups.n_groups, "pairs": groups.pairs.tobytes(), "times": groups.times.tobytes()}


def _from_row(row: dict) -> Fragment:
    unpack = lambda o: o and Open(o["start_a"], o["start_b"], np.frombuffer(o["a"], np.uint32), np.frombuffer(o["b"], np.uint32))
    groups = Groups(row["text"], row["n_a"], row["n_b"], row["n_groups"], np.frombuffer(row["pairs"], np.int64),
                    np.frombuffer(row["times"], np.int64)) if row["closed"] else None
    return Fragment(unpack(row["prefix"]), groups, unpack(row["suffix"]))


def _table(rows: list[dict], like: pa.DataType) -> pa.RecordBatch:
    spots = pa.struct([("start_a", pa.int64()), ("start_b", pa.int64()), ("a", pa.binary()), ("b", pa.binary())])
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
        [("doc_id", like), ("text_no", pa.int64()), ("piece", pa.int32()), ("usable", pa.bool_()), ("closed", pa.bool_()), ("prefix", spots),
         ("suffix", spots), ("text", pa.binary()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
         ("pairs", pa.binary()), ("times", pa.binary())]))


def _piece_aligner(tokenizer: str, model: bytes) -> Callable[[_Batches], _Batches]:
    """Each piece of a long text as a fragment."""
    def align(batches: _Batches) -> _Batches:
        a, b = _sides(tokenizer, model)
        for batch in batches:
            for row in batch.to_pylist():
                tokens, usable = [], True
                for side, text in ((a, row["text_a"]), (b, row["text_b"])):
                    block = TextBlock(0, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
                    ids, bounds = side.encode(block)
                    usable &= bool(side.rebuilds(block, ids, bounds)[0])
                    tokens.append(ids.astype(np.uint32))
                part = fragment(Open(row["start_a"], row["start_b"], *tokens), a, b) if usable else Fragment(Open())
                yield _table([_to_row(row["doc_id"], row["text_no"], row["piece"], usable, part)], batch.schema.field("doc_id").type)
    return align


def _composer(tokenizer: str, model: bytes, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Composes the neighbouring fragments of one branch of a text's tree; the last step gives the document's row."""
    def reduce(rows: pa.Table) -> pa.Table:
        a, b = _sides(tokenizer, model)
        parts = sorted(rows.to_pylist(), key=lambda row: row["piece"])
        usable, whole = all(row["usable"] for row in parts), Fragment(Open())
        if usable:
            whole = _from_row(parts[0])
            for row in parts[1:]:
                whole = compose(whole, _from_row(row), a, b)
        if last:
            return pa.Table.from_batches([_documents(rows["doc_id"].combine_chunks()[:1], [whole.groups or Groups()])])
        first = parts[0]
        return pa.Table.from_batches([_table([_to_row(first["doc_id"], first["text_no"], first["piece"] // FAN, usable, whole)],
                                             rows.schema.field("doc_id").type)])
    return reduce


def align_documents(docs: DataFrame, folder: str, tokenizer_file: str, model_file: str, id_column: str = "doc_id",
                    text_column: str = "text", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Align a byte-level BPE tokenizer (a) with a SentencePiece model (b) on every text.

    Columns: doc_id, n_a, n_b, n_groups, n_links, groups (ids of both per group: a1,a2|b1;a3|b2,b3),
    pairs and times (packed: linked id pairs and how often each is linked). Both encode the text with
    one space before it, special strings as plain text. A text that is NULL or empty, or that the ids
    of either side do not spell byte by byte, has no tokens. Every row gives one row, rows of one id too.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    with open(model_file, "rb") as file:
        model = file.read()
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.octet_length("text") > piece_bytes, F.lit(False))
    short = docs.filter(~is_long).mapInArrow(_aligner(tokenizer, model), _DOCUMENT.format(id=kind))
    pieces = stored(docs.filter(is_long).mapInArrow(_splitter(tokenizer, model, piece_bytes), _PIECE.format(id=kind)), f"{folder}/pieces")
    most = pieces.agg(F.max("pieces")).first()[0]
    if most is None:
        return short
    parts = pieces.repartition("text_no", "piece").mapInArrow(_piece_aligner(tokenizer, model), _FRAGMENT.format(id=kind))
    while most > 1:
        last = most <= FAN
        parts = parts.groupBy("text_no", F.floor(F.col("piece") / FAN)).applyInArrow(
            _composer(tokenizer, model, last), (_DOCUMENT if last else _FRAGMENT).format(id=kind))
        most = -(-most // FAN)
    return short.union(parts)


def _unpack_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pairs, times, bounds) of the documents in a batch."""
    times = [np.frombuffer(t.as_buffer(), np.uint32) for t in batch.column("times")]
    pairs = [np.cumsum(np.frombuffer(p.as_buffer(), np.uint32 if len(p.as_buffer()) == 4 * len(t) else np.uint64), dtype=np.int64)
             for p, t in zip(batch.column("pairs"), times)]
    bounds = np.append(0, np.cumsum([len(t) for t in times], dtype=np.int64))
    return np.concatenate([np.zeros(0, np.int64), *pairs]), np.concatenate([np.zeros(0, np.uint32), *times]), bounds


def _count_pairs(batches: _Batches) -> _Batches:
    for batch in batches:
        pairs, counts = np.unique(_unpack_pairs(batch)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])


def _adder(counts: Broadcast) -> Callable[[_Batches], _Batches]:
    def add(batches: _Batches) -> _Batches:
        known, n, best = counts.value
        for batch in batches:
            pairs, times, bounds = _unpack_pairs(batch)
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times = times * (known[at] == pairs) if len(known) else times * 0
            sums = [np.append(0, np.cumsum(times.astype(np.int64) * values[at])) if len(known) else np.zeros(len(pairs) + 1, np.int64)
                    for values in (best, n)]
            columns = dict(zip(batch.schema.names, batch.columns))
            for name, total in zip(("n_best", "count_sum"), sums):
                columns[name] = pa.array(np.asarray(columns[name]) + np.diff(total[bounds]))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return add


def count_links(aligned: DataFrame, folder: str, vocabulary_size: int, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Add n_best and count_sum to aligned documents, a stored table.

    A linked id pair's count is the number of documents that link it. count_sum adds the counts of a
    document's links; n_best is how many of them have the highest count of all pairs with their first
    id. vocabulary_size is that of the second tokenizer.
    """
    spark = aligned.sparkSession
    first = F.floor(F.col("pair") / vocabulary_size)
    counts = (aligned.select("pairs", "times").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
              .withColumn("first", first).withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("first"))))
    counts = stored(counts, f"{folder}/pair_counts")
    parts = max(1, -(-counts.count() // pairs_at_once))
    result = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        if part:
            result = stored(result, f"{folder}/counted={part}")
        table = counts.filter(F.pmod("first", F.lit(parts)) == part).select("pair", "n", "best").toArrow().sort_by("pair")
        arrays = tuple(table[name].to_numpy().astype(np.int64) for name in ("pair", "n", "best"))
        result = result.mapInArrow(_adder(spark.sparkContext.broadcast(arrays)), result.schema)
    return result.drop("pairs", "times")


def document_token_alignment(spark: SparkSession, folder: str, tokenizer_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Token alignment of every document of a dataset folder, with a digest of its groups.

    The files default to byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    work = run_folder(spark, "token_alignment")
    aligned = align_documents(read_table(spark, folder, "documents"), work, tokenizer_file, model_file)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), f"{work}/aligned")
    size = SentencePieceProcessor(model_file=model_file).get_piece_size()
    return count_links(aligned, work, size).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
