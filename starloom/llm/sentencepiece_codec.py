"""SentencePiece models run by the tokenizers library: encoding, decoding, parity.

The model file is parsed into its pieces, scores and normaliser rules, and an equal
tokenizer is built from them. Unigram models keep their scores; BPE models get the merge
list their scores imply. Pieces missing from the vocabulary fall back to bytes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from starloom.llm.encoder import WordEncoder
from starloom.llm.words import TextBlock, ragged_positions, text_blocks
from starloom.sources.tables import read_table

#: How pieces write a space.
SPACE = "▁"
#: Piece types of the model format that stand for text: normal, user-defined, unused.
_TEXT_TYPES = (1, 4, 5)
_UNIGRAM, _BPE, _BYTE = 1, 2, 6
#: Words remembered by one Python worker, which also holds the model itself.
MAX_WORDS = 250_000
#: Text bytes encoded together. A Python worker keeps most of what its largest step took, also for later jobs.
ENCODE_BYTES = 256 << 10
#: Texts of each task that SentencePiece itself also encodes whole; it encodes every distinct word.
PARITY_TEXTS = 8


def _merges(pieces: dict[str, int], scores: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, best score first."""
    pairs = [(-scores[piece], pieces[piece], at, (piece[:at], piece[at:]))
             for piece in scores for at in range(1, len(piece)) if piece[:at] in pieces and piece[at:] in pieces]
    return [pair for *_, pair in sorted(pairs)]


def parse_model(model: bytes) -> sentencepiece_model_pb2.ModelProto:
    """The parts of a SentencePiece model file."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    return proto


def build_tokenizer(proto: sentencepiece_model_pb2.ModelProto) -> Tokenizer:
    """A tokenizer equal to the model, except that it adds no space before a text."""
    names = {p.piece: i for i, p in enumerate(proto.pieces)}
    unknown = next((i for i, p in enumerate(proto.pieces) if p.type == 2), 0)
    byte_fallback = proto.trainer_spec.byte_fallback
    if proto.trainer_spec.model_type == _UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in proto.pieces], unk_id=unknown, byte_fallback=byte_fallback)
    elif proto.trainer_spec.model_type == _BPE:
        scores = {p.piece: p.score for p in proto.pieces if p.type in _TEXT_TYPES}
        model = models.BPE(names, _merges(names, scores), unk_token=proto.pieces[unknown].piece, fuse_unk=True,
                           byte_fallback=byte_fallback)
    else:
        raise ValueError("only unigram and BPE models have pieces to rebuild")
    tokenizer = Tokenizer(model)
    rules = proto.normalizer_spec
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"(?<!{SPACE}){SPACE}"), "merged_with_next")
    return tokenizer


class Codec:
    """Encodes and decodes text blocks with one SentencePiece model."""

    def __init__(self, model: bytes):
        self.reference = SentencePieceProcessor(model_proto=model)
        proto = parse_model(model)
        rules = proto.normalizer_spec
        texts = [p.piece for p in proto.pieces if p.type in _TEXT_TYPES]
        if any(SPACE in piece.lstrip(SPACE) for piece in texts):
            raise ValueError("the model has pieces that cross words")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("the model changes texts before it splits them, so they could not be decoded exactly")
        self.lead_space = rules.add_dummy_prefix
        self.encoder = WordEncoder(build_tokenizer(proto), SPACE, self.lead_space, MAX_WORDS, keep_runs=True,
                                   check=self.check_words)
        rules.add_dummy_prefix = False
        self.word_reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
        spelled = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else
                   p.piece.replace(SPACE, " ").encode() if p.type in _TEXT_TYPES else b"" for p in proto.pieces]
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds) of the block's texts."""
        return self.encoder.encode(block)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> TextBlock:
        """The texts that ids[bounds[i]:bounds[i + 1]] stand for."""
        lengths = self.lengths[ids]
        data = self.bytes[ragged_positions(self.starts[ids], lengths)]
        offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))[bounds]
        if self.lead_space:
            filled = np.diff(offsets) > 0
            data = np.delete(data, offsets[:-1][filled])
            offsets = offsets - np.concatenate((np.zeros(1, np.int64), np.cumsum(filled)))
        return TextBlock(0, data, offsets)

    def check_words(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Fail if SentencePiece itself gives other ids for one of the words, which bring their own leading spaces."""
        expected = self.word_reference.encode(words, num_threads=1)
        if ids.tolist() == [i for word in expected for i in word] and lengths.tolist() == [len(word) for word in expected]:
            return
        ends = np.cumsum(lengths).tolist()
        word = next(w for w, want, start, end in zip(words, expected, [0, *ends], ends) if ids[start:end].tolist() != want)
        raise ValueError(f"the rebuilt tokenizer and SentencePiece differ on {word[:200]!r}")

    def check_parity(self, block: TextBlock, ids: np.ndarray, bounds: np.ndarray, texts: int) -> None:
        """Fail if SentencePiece itself gives other ids for one of the first texts."""
        for i in range(min(texts, len(block))):
            text = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode("utf-8", "replace")
            if self.reference.encode(text) != ids[bounds[i] : bounds[i + 1]].tolist():
                raise ValueError(f"the rebuilt tokenizer and SentencePiece differ on {text[:200]!r}")


@lru_cache(maxsize=2)
def codec_for(model: bytes) -> Codec:
    """The worker's codec for a model file's content."""
    return Codec(model)


def _default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _encoder(model: bytes, text_column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, to_check = codec_for(model), PARITY_TEXTS
        for batch in batches:
            for block in text_blocks(batch.column(text_column), ENCODE_BYTES):
                ids, bounds = codec.encode(block)
                codec.check_parity(block, ids, bounds, to_check)
                to_check = max(0, to_check - len(block))
                back = codec.decode(ids, bounds)
                same = np.diff(back.offsets) == np.diff(block.offsets)
                if not (same.all() and np.array_equal(back.data, block.data)):
                    same &= [back.data[a:b].tobytes() == block.data[c:d].tobytes() for a, b, c, d in
                             zip(back.offsets, back.offsets[1:], block.offsets, block.offsets[1:])]
                rows = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
                     pa.array(np.diff(bounds)), pa.array(same)],
                    names=[*rows.schema.names, "token_ids", "n_tokens", "decodes"])
    return encode


def encode_documents(docs: DataFrame, model_file: str | None = None, text_column: str = "text") -> DataFrame:
    """Add token_ids, n_tokens and decodes (the ids decode to the same text) to every row.

    A NULL text counts as empty and has no ids. Columns of those names are replaced.
    Rows stay in their partitions; nothing is shuffled.
    """
    with open(model_file or _default_model(), "rb") as file:
        model = file.read()
    kept = docs.drop("token_ids", "n_tokens", "decodes")
    schema = kept.select("*", F.lit(None).cast("array<int>").alias("token_ids"), F.lit(0).cast("long").alias("n_tokens"),
                         F.lit(None).cast("boolean").alias("decodes")).schema
    return kept.mapInArrow(_encoder(model, text_column), schema)


def sentencepiece_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document of a dataset folder: doc_id, token_ids, n_tokens, decodes."""
    return encode_documents(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
