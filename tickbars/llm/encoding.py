"""Encode texts as token ids using the `tokenizers` library.

Most words in a corpus are repeats. If a tokenizer provably encodes each word independently, distinct words are encoded
once and cached, which produces the same ids several times faster. Other tokenizers fall back to encoding whole texts.
"""

import json
from collections.abc import Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickbars.llm.arrays import Words, get_string_buffers

# Per-worker cache limits: the maximum number of words, and the maximum size of a cached word.
CACHED_WORDS, CACHED_WORD_BYTES = 500_000, 64

# Uncached words are tokenized in batches of this size, joined by a separator that rarely occurs in real text.
WORDS_PER_CALL, SEPARATOR = 500, b"\x01"

# Normalizers whose effect on a word does not depend on context beyond the surrounding whitespace.
LOWERCASE = {"type": "Lowercase"}
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    LOWERCASE,
)

# Pre-tokenizers that always split on whitespace, discard it, and separate letters from punctuation.
WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class Encoder:
    """Encodes texts as little-endian ids of `dtype`, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        self._known: dict[bytes, bytes] = {}
        config = json.loads(tokenizer_json)
        self.wordwise = _is_wordwise(config)
        self._lowers = LOWERCASE in _get_normalizers(config)
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end = np.array([end_id], self.dtype).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, followed by the end id. Nulls are treated as empty strings."""
        texts = texts.fill_null("")
        if not self.wordwise:
            return [
                self._ids(text).tobytes() + self._end
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        words = Words.of(_prenormalize_texts(texts, self._lowers))
        encoded_vocab = self._encode_words(
            words.vocabulary.to_numpy(zero_copy_only=False)
        )
        data, offsets = get_string_buffers(
            pa.array(encoded_vocab, pa.large_binary()).take(words.codes)
        )
        return [
            data[start:stop].tobytes() + self._end
            for start, stop in pairwise(offsets[words.bounds].tolist())
        ]

    def _encode_words(self, words: np.ndarray) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        for cache_misses in batched(
            (index for index, ids in enumerate(encoded) if ids is None), WORDS_PER_CALL
        ):
            for index, ids in zip(
                cache_misses,
                self._encode_together(words[list(cache_misses)]),
                strict=True,
            ):
                encoded[index] = ids
                if (
                    len(self._known) < CACHED_WORDS
                    and len(words[index]) <= CACHED_WORD_BYTES
                ):
                    self._known[words[index]] = ids
        return encoded

    def _encode_together(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words in one call, falling back to one call per word if the separator's id is ambiguous."""
        separator_ids = self._ids(SEPARATOR)
        ids = self._ids((b" " + SEPARATOR + b" ").join(words))
        boundaries = np.flatnonzero(np.isin(ids, separator_ids)).tolist()
        if len(separator_ids) != 1 or len(boundaries) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        data, width = ids.tobytes(), self.dtype.itemsize
        return [
            data[(left + 1) * width : right * width]
            for left, right in pairwise([-1, *boundaries, len(ids)])
        ]

    def _ids(self, text: bytes) -> np.ndarray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)


def _get_normalizers(config: dict) -> list[dict]:
    normalizer = config.get("normalizer")
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _is_wordwise(config: dict) -> bool:
    """Return whether a text's ids equal the concatenated ids of its words, even after `_prenormalize_texts`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    return (
        first in WORDWISE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(step in WORDWISE_NORMALIZERS for step in _get_normalizers(config))
        and all(
            token.split() == [token]
            and not token[0].isalpha()
            and not set(token) & set(".,")
            for token in added_tokens
        )
        and not config["model"].get("dropout")
    )


def _prenormalize_texts(texts: pa.Array, lowercase: bool) -> pa.Array:
    """Lowercase and split off punctuation as the tokenizer would, so "Word," is cached as "word" and ","."""
    data, offsets = get_string_buffers(texts)
    data = data.copy()
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    if lowercase:
        capitals = (
            np.flatnonzero((data[1:-1] >= ord("A")) & (data[1:-1] <= ord("Z"))) + 1
        )
        capitals = capitals[
            np.isin(data[capitals - 1], list(b" \n")) & is_lower[capitals + 1]
        ]
        data[capitals[~np.isin(capitals + 1, offsets)]] += ord("a") - ord("A")
    punctuation = (
        np.flatnonzero(
            ((data[1:] == ord(".")) | (data[1:] == ord(","))) & is_lower[:-1]
        )
        + 1
    )
    buffers = (
        offsets + np.searchsorted(punctuation, offsets),
        np.insert(data, punctuation, ord(" ")),
    )
    return pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )
