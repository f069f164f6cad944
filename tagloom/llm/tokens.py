"""Tokenization with a word-level cache, so each distinct word is encoded only once."""

import codecs
import functools
import json
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tagloom.llm import batches

# About 120 MB of words and ids. Frequent words appear early, so a full cache skips new entries.
_MAX_REMEMBERED = 800_000
# Clear the cache after this many misses, since the input language may have changed.
_FORGET_AFTER = 20_000_000
_MAX_WORD_BYTES = 40


def _byte_lookup_table(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_LETTERS = string.ascii_letters.encode()
_IS_LETTER = _byte_lookup_table(_LETTERS)
_IS_VISIBLE = _byte_lookup_table(bytes(range(0x21, 0x7F)))
# Exclude the UTF-8 lead bytes C2 and E1 to E3, which cover all non-ASCII whitespace.
_BEGINS_WORD = _byte_lookup_table(
    _LETTERS + bytes(range(0xC3, 0xE1)) + bytes(range(0xE4, 0xF5))
)
# Latin, Greek or Cyrillic letters, which the byte-level pattern never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+")
# Byte-level vocabularies map space and non-printable bytes to code points from 256 upward.
_UNPRINTED = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_SPELLING = "".join(
    chr(256 + _UNPRINTED.index(n) if n in _UNPRINTED else n) for n in range(256)
)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer's only preprocessing is the byte-level BPE regex split."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            " " in token["content"] or token["content"].isalpha()
            for token in added_tokens
        )
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word.

    Texts are split only at guaranteed token boundaries, so the ids match those from encoding the
    whole text. If the tokenizer's boundaries are unknown, each text is treated as a single word.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._cuts_known = _is_plain_byte_level_bpe(config)
        reserved_chars = "".join(token["content"] for token in config["added_tokens"])
        self._ends_word = _byte_lookup_table(
            "".join(set(string.punctuation + "\n") - set(reserved_chars)).encode()
        )
        self._merge = self._tokenizer.model.tokenize
        self._remembered: dict[bytes, bytes] = {}
        self._n_learnt = 0

    def _cuts(self, data: bytes) -> np.ndarray:
        """Return a boolean mask of the byte offsets that are guaranteed token boundaries."""

        def byte_mask(table: bytes) -> np.ndarray:
            return np.frombuffer(data.translate(table), bool)

        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_known:
            is_space, is_visible, begins_word = map(
                byte_mask, (_byte_lookup_table(b" "), _IS_VISIBLE, _BEGINS_WORD)
            )
            is_boundary[1:-1] = is_visible[:-1] & is_space[1:]
            is_boundary[1:-1] |= (
                byte_mask(_IS_LETTER)[:-1] & byte_mask(self._ends_word)[1:]
            )
            is_boundary[:-2] |= is_space[:-1] & begins_word[1:]
            is_boundary[2:-1] |= (
                is_visible[:-2]
                & byte_mask(_byte_lookup_table(b"\n"))[1:-1]
                & begins_word[2:]
            )
        return is_boundary

    def _learn(self, word: bytes) -> bytes:
        """Encode an uncached word as packed token ids. Plain words skip the slow pre-tokenizer."""
        text = word.decode()
        if self._cuts_known and _PLAIN_WORD.fullmatch(text):
            byte_level_text, _ = codecs.charmap_decode(word, "strict", _SPELLING)
            ids = [token.id for token in self._merge(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = array("i", ids).tobytes()
        self._n_learnt += 1
        if self._n_learnt % _FORGET_AFTER == 0:
            self._remembered.clear()
        if len(word) <= _MAX_WORD_BYTES and len(self._remembered) < _MAX_REMEMBERED:
            self._remembered[word] = packed_ids
        return packed_ids

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the offsets delimiting each word."""
        codes, unique_words = batches.factorize(words.cast(pa.binary()))
        get_cached = self._remembered.get
        encode_word = self._learn
        packed_ids = [
            get_cached(word) or encode_word(word)
            for word in unique_words.to_numpy(zero_copy_only=False)
        ]
        _, offsets, data = pa.array(packed_ids, pa.binary()).take(codes).buffers()
        offsets = np.frombuffer(offsets, np.int32, len(words) + 1) // 4
        return np.frombuffer(data, np.int32, offsets[-1]), offsets

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, ending each text with ``end_id``."""
        data, offsets = batches.concat_utf8(texts)
        is_boundary = self._cuts(data)
        is_boundary[offsets] = is_boundary[offsets[1:] - 1] = True
        split_offsets = np.flatnonzero(is_boundary)
        text_bounds = np.searchsorted(split_offsets, offsets)
        word_indices = np.delete(np.arange(len(split_offsets) - 1), text_bounds[1:] - 1)
        ids, word_offsets = self._look_up(
            batches.split_at_offsets(data, split_offsets).take(word_indices)
        )
        n_preceding_texts = np.arange(len(text_bounds))
        text_offsets = word_offsets[text_bounds - n_preceding_texts]
        return (
            np.insert(ids, text_offsets[1:], end_id),
            text_offsets + n_preceding_texts,
        )


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return the per-process encoder, so that later tasks reuse its word cache."""
    return CachingEncoder(definition)
