"""Secrets in texts: known patterns, and strings that only a random source makes.

Patterns find assigned passwords and keys, access key ids and long hex strings. Other long
tokens go through a battery of tests in the alphabet of their likely encoding. A token
counts as random when its symbols pass tests for even use, runs and serial correlation,
and are too even for written language. That last test is stricter for short tokens, which
say little, and its p-values are held to a false-discovery rate over a few neighbouring
tokens, so that a key is found as well in a long text as in a short one.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import text_blocks
from starloom.sources.tables import read_table

#: Kinds of spans in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")

#: Alphabets by encoding, smallest first; a token belongs to the first that has all its symbols.
ALPHABETS = (string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_uppercase + "234567",
             string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
             string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_")
#: Symbols are compared in this many equal ranges of their alphabet.
RANGES = 8
#: Chi-squared that written language adds per symbol, and the limits for both kinds of error.
LANGUAGE_EXCESS = 1.2
RANDOM_REJECT = 0.001
FALSE_DISCOVERIES = 0.01
#: Neighbouring long tokens that are held to the false-discovery rate together.
STRETCH_TOKENS = 5


def _below(z: float) -> float:
    """Share of a normal distribution below z."""
    return math.erfc(-z / math.sqrt(2)) / 2


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def language_p_value(token: str) -> float:
    """How likely written language is to look as random as the token; 1 if a test rejects randomness."""
    alphabet = next((a for a in ALPHABETS if not set(token) - set(a)), None)
    if alphabet is None:
        return 1.0
    n, size = len(token), len(alphabet)
    values = [alphabet.index(c) for c in token]
    counts = [0] * RANGES
    for value in values:
        counts[value * RANGES // size] += 1
    even = sum(c * c for c in counts) * RANGES / n - n
    free = RANGES - 1
    # The cube root of a chi-squared value is close to normal.
    uniform = 1 - _below(((even / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    high = [value * 2 >= size for value in values]
    above = sum(high)
    below = n - above
    if not above or not below:
        return 1.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    expected = 1 + 2 * above * below / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    mean = sum(values) / n
    around = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / max(around, 1e-9) * math.sqrt(n)
    if min(uniform, _two_sided((runs - expected) / spread), _two_sided(serial)) < RANDOM_REJECT:
        return 1.0
    excess = n * LANGUAGE_EXCESS
    return _below((even - free - excess) / math.sqrt(2 * (free + 2 * excess)))


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; in characters, end exclusive."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    tokens = [m.span() for m in _LONG_TOKEN.finditer(text)]
    for start, end in tokens:
        if end - start >= 32:
            spans += [("hex", *m.span()) for m in _HEX.finditer(text, start, end)]
    # A token meets a span if one of those that start before its end reaches past its start.
    taken = sorted((start, end) for _, start, end in spans)
    reach = [0, *accumulate((end for _, end in taken), max)]
    free = [(s, e) for s, e in tokens if reach[bisect_left(taken, (e,))] <= s]
    for first in range(0, len(free), STRETCH_TOKENS):
        scored = [(language_p_value(text[s:e]), s, e) for s, e in free[first : first + STRETCH_TOKENS]]
        tested = sorted(token for token in scored if token[0] < 1)
        passed = max((i for i, (p, *_) in enumerate(tested, 1) if p <= FALSE_DISCOVERIES * i / len(tested)), default=0)
        spans += [("random", s, e) for _, s, e in tested[:passed]]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def redacted(text: str, mark: str = "[secret]") -> str:
    """The text with every secret replaced by a mark; overlapping secrets share one."""
    parts, at = [], 0
    for _, start, end in secret_spans(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            rows = batch.slice(block.first, len(block))
            found = [[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text or "")] for text in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, kind)], names=["doc_id", "secrets"])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id and secrets, an array of kind, start and end. NULL counts as empty. Nothing is shuffled."""
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(_scan, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, "
                                    "secrets array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with secrets replaced in the text; all rows and other columns stay, NULL texts too."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index(text_column)
            for block in text_blocks(batch.column(column)):
                rows = batch.slice(block.first, len(block))
                texts = [None if text is None else redacted(text) for text in rows.column(column).to_pylist()]
                yield rows.set_column(column, rows.schema.field(column), pa.array(texts, rows.schema.field(column).type))
    return docs.mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of a dataset folder.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the pattern spans), spans (all
    of them), each span written kind:start:end and joined by commas.
    """
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
