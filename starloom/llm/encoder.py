"""Tokenizer encoding at word speed.

A tokenizer whose pieces never cross a space followed by a visible character gives the
same ids for a text as for its space-led words one by one. Texts repeat their words, so
each distinct word is encoded once by the tokenizers library and the ids of a text are
put together from arrays. Texts holding one of the tokenizer's special strings are
encoded whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from starloom.llm.words import TextBlock, byte_class, ragged_positions, span_hashes

#: Words remembered by one Python worker; the memory is emptied when it is full.
MAX_WORDS = 600_000
#: Text bytes encoded together; more text shares more words.
ENCODE_BYTES = 2 << 20
#: Words joined into one string per call into the library.
WORDS_PER_CALL = 64

#: Bytes that start a visible character for certain. C2, E1, E2 and E3 may start a Unicode space.
_VISIBLE = byte_class([(0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4)])


class WordEncoder:
    """Encodes text blocks with a tokenizer whose words start at spaces.

    space_mark is how the vocabulary writes a leading space. With lead_space every
    non-empty text is encoded as if one more space stood before it. With keep_runs pieces
    may hold several spaces, so a run of them stays with the word after it; the mark itself
    then counts as a space too. check gets the words of every encoding with their ids and
    numbers of ids.
    """

    def __init__(self, tokenizer: Tokenizer, space_mark: str, lead_space: bool = False, max_words: int = MAX_WORDS,
                 keep_runs: bool = False, check: Callable[[list[str], np.ndarray, np.ndarray], None] | None = None):
        self.max_words = max_words
        self.written_mark = space_mark.encode() if keep_runs else b""
        self.check = check
        self.tokenizer = tokenizer
        self.lead_space = lead_space
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.starts_word = np.array([(tokenizer.id_to_token(i) or "").startswith(space_mark) for i in range(size)])
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of text i are ids[bounds[i]:bounds[i + 1]]."""
        data, offsets = block.data, block.offsets
        filled = offsets[:-1][np.diff(offsets) > 0]
        if not len(filled):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if self.lead_space:
            data = np.insert(data, filled, 0x20)
            offsets = offsets + np.searchsorted(filled, offsets)
            filled = offsets[:-1][np.diff(offsets) > 0]
        cuts, gaps = data == 0x20, self._gaps(data)
        if self.written_mark:
            cuts[1:] &= ~gaps[:-1]
        else:
            cuts[:-1] &= _VISIBLE[data[1:]]
            cuts[-1] = False
        cuts[filled[1:] - 1] = False
        self._keep_whole(data, offsets, cuts)
        cuts[filled] = True
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data))
        hashes, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        rows = self._rows(hashes.tolist(), data, gaps, starts[first], ends[first])[word]
        lengths = self.lengths[rows]
        ids = self.ids[ragged_positions(self.starts[rows], lengths)]
        before = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))
        return ids, before[np.searchsorted(starts, offsets)]

    def _gaps(self, data: np.ndarray) -> np.ndarray:
        """The bytes that the tokenizer sees as spaces."""
        gaps = data == 0x20
        if self.written_mark and self.written_mark in (raw := data.tobytes()):
            for found in re.finditer(re.escape(self.written_mark), raw):
                gaps[found.start() : found.end()] = True
        return gaps

    def _keep_whole(self, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> None:
        """Take back the cuts inside texts that hold a special string."""
        if not self.special:
            return
        raw = data.tobytes()
        for mark in self.special:
            at = raw.find(mark)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, side="right")) - 1
                cuts[offsets[text] : offsets[text + 1]] = False
                at = raw.find(mark, int(offsets[text + 1]))

    def _rows(self, hashes: list[int], data: np.ndarray, gaps: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each word's ids are kept, after encoding those not known yet."""
        if len(self.known) + len(hashes) > self.max_words:
            self._forget()
        rows = np.array([self.known.get(h, -1) for h in hashes], dtype=np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            first, last = starts[new], ends[new]
            spaces = np.concatenate((np.zeros(1, np.int64), np.cumsum(gaps)))
            plain = (data[first] == 0x20) & (spaces[last] - spaces[first] == 1)
            plain[plain] &= _VISIBLE[data[np.minimum(first[plain] + 1, len(data) - 1)]]
            raw = data.tobytes()
            order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(first[order].tolist(), last[order].tolist())]
            joined = int(plain.sum())
            ids, lengths = self._encode_words(words[:joined])
            rest, rest_lengths = self._encode_each(words[joined:])
            ids, lengths = np.concatenate((ids, rest)), np.concatenate((lengths, rest_lengths))
            if self.check:
                self.check(words, ids, lengths)
            at = len(self.lengths)
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.ids = np.concatenate((self.ids, ids))
            rows[new[order]] = np.arange(at, at + len(order))
            self.known.update((hashes[n], at + i) for i, n in enumerate(new[order].tolist()))
        return rows

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of words that hold one space each, at their start."""
        calls = ["".join(words[i : i + WORDS_PER_CALL]) for i in range(0, len(words), WORDS_PER_CALL)]
        found = [e.ids for e in self.tokenizer.encode_batch(calls, add_special_tokens=False)]
        ids = np.array([i for call in found for i in call], dtype=np.uint32)
        starts = np.flatnonzero(self.starts_word[ids])
        if len(starts) != len(words) or (len(words) and starts[0] != 0):
            return self._encode_each(words)
        return ids, np.diff(np.append(starts, len(ids)))

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        return (np.array([i for call in found for i in call], dtype=np.uint32),
                np.array([len(call) for call in found], dtype=np.int64))


class TextEncoder:
    """Encodes text blocks whole, for tokenizers whose pieces may cross words."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = block.data.tobytes(), block.offsets.tolist()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])]
        found = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        bounds = np.concatenate(([0], np.cumsum([len(ids) for ids in found], dtype=np.int64)))
        return np.array([i for ids in found for i in ids], dtype=np.uint32), bounds


@lru_cache(maxsize=2)
def encoder_for(tokenizer_json: str, plain_marks: bool = False) -> WordEncoder | TextEncoder:
    """The worker's encoder for a tokenizer file's content.

    With plain_marks special strings inside texts are ordinary text. Byte-level BPE without a normaliser splits before a space that a visible character
    follows; any other tokenizer gets whole texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain_marks
    split = json.loads(tokenizer_json)
    by_word = split["pre_tokenizer"] == {**(split["pre_tokenizer"] or {}), "type": "ByteLevel",
                                         "add_prefix_space": False, "use_regex": True}
    by_word &= split["normalizer"] is None and not any(t["lstrip"] or t["rstrip"] for t in split["added_tokens"])
    return WordEncoder(tokenizer, "Ġ") if by_word else TextEncoder(tokenizer)
