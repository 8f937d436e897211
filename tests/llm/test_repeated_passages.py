"""Repeated passages against a plain search through all strings of small texts. The texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm.repeated_passages import earlier_equals, remove_repeated_passages
from starloom.sources.shared import run_folder


def _expected(rows: list[tuple], length: int) -> list[tuple]:
    smallest: dict[bytes, float] = {}
    order = [(float("-inf") if i is None else i, (t or "").encode()) for i, t in rows]
    for i, data in order:
        for at in range(len(data) - length + 1):
            key = data[at : at + length]
            smallest[key] = min(i, smallest.get(key, i))
    results = []
    for (doc_id, _), (i, data) in zip(rows, order):
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if smallest[data[at : at + length]] < i:
                gone[at : at + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
        results.append((doc_id, len(data), [tuple(map(int, e)) for e in edges.reshape(-1, 2)],
                        bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(results, key=str)


def _found(spark, rows: list[tuple], length: int = 50, **limits) -> list[tuple]:
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, kept int").repartition(3)
    result = remove_repeated_passages(docs, run_folder(spark, "repeated"), length, **limits)
    return sorted(((r.doc_id, r.n_bytes, [(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in result.collect()), key=str)


def _texts(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    parts = ["".join(draw.choices("ab é.", k=draw.randint(20, 140))) for _ in range(25)]
    rows = [(draw.randrange(150), "".join(draw.choices(parts, k=draw.randint(0, 5)))[draw.randint(0, 9):]) for _ in range(120)]
    return rows + [(None, parts[0] + parts[1]), (None, parts[1]), (7, None), (8, ""), (9, "a" * 500), (10, "a" * 49), (11, "b" + "a" * 300)]


@pytest.mark.parametrize("limits", [{}, {"frequent_blocks": 0, "context_text": 2000}])
def test_equals_plain_search(spark, limits):
    rows = _texts(1)
    assert _found(spark, rows, **limits) == _expected(rows, 50)


def test_other_length_and_many_blocks(spark):
    rows = _texts(2)
    assert _found(spark, rows, 33, context_text=3000, block_bytes=700) == _expected(rows, 33)


def test_very_long_texts(spark):
    draw = random.Random(3)
    first = "".join(draw.choices("abcdefgh ", k=3_000_000))
    rows = [(1, first), (2, "x" + first[1_000_000:1_000_100] + "y" + first[2_999_000:] + "z" * 1000)]
    assert [(r[0], r[2]) for r in _found(spark, rows)] == [(1, []), (2, [(1, 101), (102, 1102)])]


def test_empty_table(spark):
    assert _found(spark, []) == []


def test_radix_order_drops_unequal_strings():
    data = np.frombuffer(b"abcdefghijklmnop" * 2 + b"abcdefghijklmnoX" + bytes(8), np.uint8)
    starts, owners = np.array([0, 16, 32]), np.array([5, 3, 4])
    assert earlier_equals(data, starts, owners, 16).tolist() == [True, False, False]
    assert earlier_equals(data, starts, owners, 15).tolist() == [True, False, True]
