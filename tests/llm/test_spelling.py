"""Spelling variants against all pairs of small vocabularies. The words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from starloom.llm.spelling_variants import count_words, document_words, group_variants
from starloom.sources.shared import run_folder


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def _grouped(spark, counts: dict[str, int], **limits) -> dict[str, tuple]:
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = group_variants(vocabulary, run_folder(spark, "spelling"), **limits).collect()
    assert len(rows) == len(counts)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 200, "words_per_filter": 30}])
def test_equals_all_pairs(spark, limits):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 7))) for _ in range(400)}
    counts = {w: draw.choice([3, 3, 4, 6, 12, 25, 50]) for w in sorted(words)}
    assert _grouped(spark, counts, **limits) == _expected(counts)


def test_long_chain_reaches_its_last_form(spark):
    chain = {"x" * (5 + i): 3 * 2**i for i in range(12)}
    assert {root for _, root, *_ in _grouped(spark, chain).values()} == {"x" * 16}


def test_very_long_and_lone_words(spark):
    counts = {"a" * 3000: 3, "a" * 2999: 6, "lonely": 5}
    assert _grouped(spark, counts) == _expected(counts)


def test_empty_vocabulary(spark):
    assert _grouped(spark, {}) == {}


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Straße, ÉTUDE-études HELLO hello"), (1, "hello"), (2, None), (3, ""), (None, "Hello abcd")],
                                 "doc_id long, text string")
    assert sorted(r.word for r in document_words(docs).collect()) == sorted(
        ["straße", "Étude", "études", "hello", "hello", "hello", "hello"])
    assert [(r.word, r.n) for r in count_words(document_words(docs)).collect()] == [("hello", 4)]
