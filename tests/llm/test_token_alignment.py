"""Token alignment against a merge of both token sequences by hand. The texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import token_alignment as ta
from starloom.llm.components import stored
from starloom.sources.shared import run_folder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def sides():
    with open(TOKENIZER, encoding="utf-8") as tokenizer, open(MODEL, "rb") as model:
        return ta._sides(tokenizer.read(), model.read())


def _groups(text: str | None, sides) -> list[tuple[list[int], list[int]]]:
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    if not text or ta.SPACE in text:
        return []
    ids = library.encode(" " + text, add_special_tokens=False).ids, SentencePieceProcessor(model_file=MODEL).encode(text)
    ends = [np.cumsum(side.lengths[i]).tolist() for side, i in zip(sides, ids)]
    common, groups, start = sorted(set(ends[0]) & set(ends[1])), [], 0
    for end in common:
        groups.append(tuple([i for i, e in zip(*pair) if start < e <= end] for pair in zip(ids, ends)))
        start = end
    return groups


def _links(groups) -> int:
    return sum(len(a) + len(b) - 1 for a, b in groups)


def _text(groups) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def _texts() -> list[tuple]:
    draw = random.Random(5)
    words = ["hello", "wörld", "  ", "1234567", "日本語", "<|endoftext|>", "<s>", "\n\n", "a" * 40, "don't", "naïveté", "\t", "🙂"]
    rows = [(i, draw.choice([" ", "", "  "]).join(draw.choices(words, k=draw.randint(1, 60)))) for i in range(40)]
    return rows + [(None, "null id"), (3, "same id"), (50, None), (51, ""), (52, " "), (53, f"a{ta.SPACE}b c"), (54, "x" * 900)]


@pytest.mark.parametrize("piece_bytes", [1 << 20, 30])
def test_equals_merge_by_hand(spark, sides, piece_bytes):
    rows = _texts()
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, groups string").repartition(3)
    work = run_folder(spark, "alignment")
    aligned = stored(ta.align_documents(docs, work, TOKENIZER, MODEL, piece_bytes=piece_bytes), f"{work}/aligned")
    expected = [(i, _groups(t, sides)) for i, t in rows]
    assert sorted(((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups.decode()) for r in aligned.collect()), key=str) == sorted(
        ((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), _links(g), _text(g)) for i, g in expected), key=str)

    pairs = [Counter(_pairs(g, sides)) for _, g in expected]
    documents = Counter(p for found in pairs for p in found)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    wanted = sorted((sum(k * (documents[p] == highest[p[0]]) for p, k in found.items()), sum(k * documents[p] for p, k in found.items()))
                    for found in pairs)
    for at_once in (1_000_000, 40):
        counted = ta.count_links(aligned, run_folder(spark, "alignment"), len(sides[1]), at_once)
        assert sorted((r.n_best, r.count_sum) for r in counted.collect()) == wanted


def _pairs(groups, sides) -> list[tuple[int, int]]:
    found = []
    for a, b in groups:
        ends_a, ends_b = (np.cumsum(side.lengths[ids]) for side, ids in zip(sides, (a, b)))
        for i, end_a, size_a in zip(a, ends_a, sides[0].lengths[a]):
            found += [(i, j) for j, end_b, size_b in zip(b, ends_b, sides[1].lengths[b])
                      if max(end_a - size_a, end_b - size_b) < min(end_a, end_b)]
    return found


def test_composition_is_associative(sides):
    text = np.frombuffer(" unbelievably  long-winded naïveté 日本語 12345 etc".encode(), np.uint8)
    block = ta.TextBlock(0, text, np.array([0, len(text)]))
    ids = [side.encode(block)[0] for side in sides]
    ends = [np.append(0, np.cumsum(side.lengths[i])) for side, i in zip(sides, ids)]
    whole = ta.fragment(ta.Open(0, 0, *ids), *sides).groups
    draw = random.Random(6)
    for _ in range(30):
        cuts = [sorted([0, len(i), *(draw.randint(0, len(i)) for _ in range(2))]) for i in ids]
        x, y, z = (ta.fragment(ta.Open(int(ends[0][a0]), int(ends[1][b0]), ids[0][a0:a1], ids[1][b0:b1]), *sides)
                   for a0, a1, b0, b1 in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:]))
        left = ta.compose(ta.compose(x, y, *sides), z, *sides).groups
        right = ta.compose(x, ta.compose(y, z, *sides), *sides).groups
        assert left.text == right.text == whole.text
        assert left.times.tolist() == right.times.tolist() == whole.times.tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    work = run_folder(spark, "alignment")
    aligned = stored(ta.align_documents(docs, work, TOKENIZER, MODEL), f"{work}/aligned")
    assert ta.count_links(aligned, work, 32_000).collect() == []
