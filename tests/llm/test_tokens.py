"""Token records, SentencePiece ids and token counts against the libraries themselves."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm import sentencepiece_codec
from starloom.llm.checksums import crc32c
from starloom.llm.sentencepiece_codec import encode_documents
from starloom.llm.token_counts import count_tokens
from starloom.llm.token_records import read_token_records, write_token_records


def thue_morse(first: str, second: str, length: int = 2048) -> str:
    """Two such words with swapped letters agree in every polynomial hash modulo a power of two."""
    return "".join((first, second)[i.bit_count() % 2] for i in range(length))


TEXTS = ["", None, "a", "  a  b ", "a\n b", "<|endoftext|> a b", "one two two one", "one two two one", "\t\t a", "don't  do 's",
         "é à 日本 語", "a　b  c", " ", "\n", "word " * 5000, "x" * 3000, "a  1", "  1", "a   日本  b", "x  ",
         thue_morse("a", "b"), thue_morse("b", "a")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", 7) for i, text in enumerate(TEXTS)] + [(2, "a", None, None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int")


def test_checksum_of_a_known_message():
    assert crc32c(np.frombuffer(b"12345678", np.uint16), np.array([0]), np.array([4]))[0] == 0x6087809A


def test_records_read_back_in_order(spark, docs, tmp_path):
    write_token_records(docs, str(tmp_path / "records"), tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(read_token_records(spark, str(tmp_path / "records"), 50_257).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    inputs = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.collect()))
    assert [-1 if r.doc_id is None else r.doc_id for r in rows] == [doc_id for doc_id, _ in inputs]
    start = 0
    for row, (_, text) in zip(rows, inputs):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.token_ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_a_damaged_record_fails_the_read(spark, docs, tmp_path):
    write_token_records(docs, str(tmp_path / "records"), tokenizer_file("byte_bpe_50k.json"))
    path = next((tmp_path / "records" / "data").iterdir())
    data = bytearray(path.read_bytes())
    data[20] ^= 1
    path.write_bytes(data)
    with pytest.raises(Exception, match="checksums"):
        read_token_records(spark, str(tmp_path / "records"), 50_257).collect()


def test_empty_table(spark, docs, tmp_path):
    write_token_records(docs.limit(0), str(tmp_path / "records"), tokenizer_file("byte_bpe_50k.json"))
    assert read_token_records(spark, str(tmp_path / "records"), 50_257).count() == 0
    assert encode_documents(docs.limit(0)).count() == 0
    assert count_tokens(docs.limit(0), str(tmp_path / "cache"), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_sentencepiece_ids_equal_the_library_and_decode(docs):
    reference = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rows = encode_documents(docs).collect()
    assert len(rows) == docs.count() and all(r.decodes for r in rows)
    assert all(r.token_ids == reference.encode(r.text or "") and r.n_tokens == len(r.token_ids) for r in rows)


def test_the_space_mark_in_a_text_gives_the_ids_of_the_library(spark):
    reference = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    marked = spark.createDataFrame([("▁ 1",), ("a ▁ b▁  c",)], "text string")
    assert all(r.token_ids == reference.encode(r.text) and not r.decodes for r in encode_documents(marked).collect())


def test_encoding_takes_the_memory_of_a_part_of_a_batch():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    sentencepiece_codec.codec_for(model)
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 500] * 400})
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in sentencepiece_codec._encoder(model, "text")(iter([batch])))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert rows == 400
    assert peak < 60e6


def test_counts_are_cached_by_content(spark, docs, tmp_path):
    model, cache = tokenizer_file("piece_bpe_32k.model"), str(tmp_path / "cache")
    reference = sentencepiece.SentencePieceProcessor(model_file=model)
    first = count_tokens(docs, cache, model, max_tokens=10).collect()
    texts = [r.text or "" for r in docs.collect()]
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in first) == sorted(
        (len(t.encode()), n := len(reference.encode(t)), n > 10) for t in texts)
    assert spark.read.parquet(cache).count() == len(set(texts))
    again = count_tokens(docs.union(spark.createDataFrame([(99, "new", None, None)], docs.schema)), cache, model, max_tokens=10)
    assert again.count() == len(first) + 1 and spark.read.parquet(cache).count() == len(set(texts)) + 1
