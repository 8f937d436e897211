"""Token ids as length-delimited binary records with an offset index.

A folder of records holds data files and two Parquet tables:

* data files: records in ascending document order. A record is the payload's length
  (unsigned 64-bit), the length's masked CRC-32C, the payload, the payload's masked CRC-32C,
  all little-endian: the framing TFRecord readers expect. The payload is the document's id
  (signed 64-bit) and its token ids (unsigned 16-bit, or 32-bit for larger vocabularies).
* index: one row per record with its file, byte offset and length, for shuffled reads.
* shards: one row per data file with its records, tokens and first token's position.

Data files get new names in every task attempt and count only once the index names them,
so a task that is lost or runs twice leaves no wrong record behind.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.checksums import crc32c, masked
from starloom.llm.encoder import ENCODE_BYTES, encoder_for
from starloom.llm.words import ragged_positions, text_blocks
from starloom.sources.shared import run_folder
from starloom.sources.tables import read_table

#: 16-bit words before and after a payload: length and its checksum, payload's checksum.
_HEAD, _TAIL = 6, 2
_NULL_ID = np.iinfo(np.int64).min
_READ_BYTES = 8 << 20
_MAX_READERS = 10_000
_INDEX = "doc_id long, shard int, file string, offset long, n_bytes long, n_tokens long"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
        else (fs.LocalFileSystem(), folder)


def _frames(keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all records as 16-bit words, words per record)."""
    width = ids.dtype.itemsize // 2
    payload = 4 + lengths * width
    sizes = payload + _HEAD + _TAIL
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), "<u2")
    whole = np.arange(4)
    out[starts[:, None] + whole] = (payload * 2).astype("<u8").view("<u2").reshape(-1, 4)
    out[starts[:, None] + _HEAD + whole] = keys.astype("<i8").view("<u2").reshape(-1, 4)
    out[ragged_positions(starts + _HEAD + 4, lengths * width)] = ids.view("<u2")
    pair = np.arange(2)
    of_length = masked(crc32c(out, starts, np.full(len(starts), 4)))
    out[starts[:, None] + 4 + pair] = of_length.astype("<u4").view("<u2").reshape(-1, 2)
    of_payload = masked(crc32c(out, starts + _HEAD, payload))
    out[(starts + sizes)[:, None] - 2 + pair] = of_payload.astype("<u4").view("<u2").reshape(-1, 2)
    return out, sizes


def _writer(folder: str, tokenizer: str, end_id: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        dtype = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        shard, offset, out = TaskContext.get().partitionId(), 0, None
        files, base = _open_folder(folder)
        name = f"part-{shard:06d}-{uuid.uuid4().hex}.tfrecord"
        try:
            for batch in batches:
                for block in text_blocks(batch.column(1), ENCODE_BYTES):
                    if out is None:
                        files.create_dir(base, recursive=True)
                        out = files.open_output_stream(f"{base}/{name}")
                    ids, bounds = encoder.encode(block)
                    if end_id is not None:
                        ids = np.insert(ids, bounds[1:], end_id)
                        bounds = bounds + np.arange(len(bounds))
                    doc_ids = batch.column(0).slice(block.first, len(block))
                    keys = np.asarray(doc_ids.fill_null(_NULL_ID))
                    framed, sizes = _frames(keys, ids.astype(dtype), np.diff(bounds))
                    out.write(framed.tobytes())
                    n_bytes = sizes * 2
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids, pa.array(np.full(len(block), shard, np.int32)), pa.array([name] * len(block)),
                         pa.array(offset + np.cumsum(n_bytes) - n_bytes), pa.array(n_bytes), pa.array(np.diff(bounds))],
                        names=["doc_id", "shard", "file", "offset", "n_bytes", "n_tokens"])
                    offset += int(n_bytes.sum())
        finally:
            if out is not None:
                out.close()
    return write


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = 0,
                        id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text and write its ids to a new folder of records.

    Documents are range-partitioned by id, so every file holds one stretch of the order and
    files can be read in order or at random. Rows with equal ids stand next to each other,
    ordered by text; NULL ids come first. A NULL text counts as empty and gives end_id
    alone (no ids without one). An empty table gives no data file and empty tables.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text"))
    ordered.mapInArrow(_writer(f"{folder}/data", tokenizer, end_id), _INDEX).write.parquet(f"{folder}/index")
    shards = (spark.read.parquet(f"{folder}/index").groupBy("shard", "file")
              .agg(F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (shards.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
     .write.parquet(f"{folder}/shards"))


def _parse(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(starts, payload sizes, words used) of the whole records at the head of a buffer."""
    starts, payloads, at = [], [], 0
    raw = words.tobytes()
    while at + _HEAD <= len(words):
        size = int.from_bytes(raw[at * 2 : at * 2 + 8], "little") // 2
        if at + size + _HEAD + _TAIL > len(words):
            break
        starts.append(at)
        payloads.append(size)
        at += size + _HEAD + _TAIL
    return np.array(starts, np.int64), np.array(payloads, np.int64), at


def _checked(words: np.ndarray, starts: np.ndarray, payloads: np.ndarray, name: str) -> None:
    stored = lambda at: np.ascontiguousarray(words[at[:, None] + np.arange(2)]).view("<u4")[:, 0]
    wrong = masked(crc32c(words, starts, np.full(len(starts), 4))) != stored(starts + 4)
    wrong |= masked(crc32c(words, starts + _HEAD, payloads)) != stored(starts + _HEAD + payloads)
    if wrong.any():
        raise ValueError(f"{name}: {int(wrong.sum())} records do not match their checksums")


def _reader(folder: str, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                position, rest = row["first_token"], b""
                with files.open_input_stream(f"{base}/{row['file']}") as stream:
                    while more := stream.read(_READ_BYTES):
                        rest += more
                        words = np.frombuffer(rest, "<u2", count=len(rest) // 2)
                        starts, payloads, used = _parse(words, width)
                        rest = rest[used * 2 :]
                        if not len(starts):
                            continue
                        _checked(words, starts, payloads, row["file"])
                        keys = np.ascontiguousarray(words[starts[:, None] + _HEAD + np.arange(4)]).view("<i8")[:, 0]
                        lengths = (payloads - 4) // width
                        ids = words[ragged_positions(starts + _HEAD + 4, payloads - 4)].view(f"<u{width * 2}").astype("<u4")
                        bounds = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))
                        binary = pa.LargeBinaryArray.from_buffers(
                            pa.large_binary(), len(keys), [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)]).cast(pa.binary())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys, mask=keys == _NULL_ID), pa.array(position + bounds[:-1]), pa.array(lengths), binary],
                            names=["doc_id", "start", "n_tokens", "token_ids"])
                        position += int(bounds[-1])
                if rest:
                    raise ValueError(f"{row['file']} ends inside a record")
    return read


def read_token_records(spark: SparkSession, folder: str, vocabulary_size: int) -> DataFrame:
    """Read a folder of records back: doc_id, start, n_tokens, token_ids.

    start is the number of ids in all documents before this one. token_ids holds the ids as
    unsigned 32-bit little-endian integers. Files are spread over tasks and read as streams;
    a record that does not match its checksums fails the read.
    """
    shards = spark.read.parquet(f"{folder}/shards").select("file", "first_token")
    readers = min(max(shards.count(), 1), _MAX_READERS)
    width = 1 if vocabulary_size <= 1 << 16 else 2
    return shards.repartition(readers).mapInArrow(
        _reader(f"{folder}/data", width), "doc_id long, start long, n_tokens long, token_ids binary")


def token_record_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents of a dataset folder as token records, read them back, and describe each.

    Columns: doc_id, start, n_tokens, ids_crc32 (CRC-32 of the ids as 32-bit integers).
    The tokenizer defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    records = run_folder(spark, "token_records")
    write_token_records(read_table(spark, folder, "documents"), records, tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        size = encoder_for(file.read()).tokenizer.get_vocab_size()
    return read_token_records(spark, records, size).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
