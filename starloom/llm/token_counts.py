"""Token counts kept by content digest, so that no text is encoded twice.

The cache is a Parquet dataset of (tokenizer, digest, n_tokens). A count belongs to the
SHA-256 of a text and to the digest of the tokenizer's file and library version, so a new
tokenizer starts with an empty cache and never reads another one's counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import text_blocks
from starloom.sources.fs import exists
from starloom.sources.shared import run_folder
from starloom.sources.tables import read_table

_CACHE = "digest binary, n_tokens long, tokenizer string"


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _counter(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                texts = batch.column(1).slice(block.first, len(block)).to_pylist()
                lengths = [len(ids) for ids in processor.encode(texts, num_threads=1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(lengths, pa.int64())],
                    names=["digest", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, cache: str, model_file: str, max_tokens: int = 4096,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than max_tokens).

    Texts are looked up in the cache folder by digest; each distinct text not found there is
    encoded once and its count appended. Only digests meet in the final join, so many copies
    of one text cost one encoding and short rows. A NULL text counts as empty.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model + sentencepiece.__version__.encode()).hexdigest()
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    misses = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    if exists(spark, cache):
        known = spark.read.schema(_CACHE).parquet(cache).filter(F.col("tokenizer") == version)
        misses = misses.join(known, "digest", "left_anti")
    (misses.mapInArrow(_counter(model), "digest binary, n_tokens long")
     .withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache))
    # A run that was stopped after its append may have left a count twice.
    counts = spark.read.schema(_CACHE).parquet(cache).filter(F.col("tokenizer") == version) \
        .groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    return (keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(counts, "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents of a dataset folder, starting from an empty cache."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), run_folder(spark, "token_counts"), model_file)
