"""A corpus made ready for training: good texts, once each, without benchmark passages or secrets, as token ids.

Each stage takes the documents that the one before it kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import remove_passages
from starloom.llm.jaccard_join import keep_one_per_group
from starloom.llm.quality import fit_quality, keep_good
from starloom.llm.secrets import redact_secrets
from starloom.llm.sentencepiece_codec import encode_documents
from starloom.sources.shared import run_folder
from starloom.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, fit_quality(docs, read_table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return keep_one_per_group(docs, run_folder(spark, "near_copies"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return _with_length(remove_passages(docs, read_table(spark, folder, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with secrets replaced by a mark."""
    return _with_length(redact_secrets(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    return encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret scan", hide_secrets),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder; every result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    results = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{results}/stage={number}")
        docs = spark.read.parquet(f"{results}/stage={number}")
    return docs
