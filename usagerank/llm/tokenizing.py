"""Encode texts with the tokenizers library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from usagerank.llm import arrays
from usagerank.llm.texts import split_at_boundaries, slices_by_size, to_utf8_buffers

MAX_CACHED_WORDS = 1_500_000
MAX_CACHED_BYTES = 32 << 20

_BYTES_PER_CALL = 4096


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER_MASK = _byte_mask(string.ascii_letters.encode())
_VISIBLE_ASCII_MASK = _byte_mask(bytes(range(0x21, 0x7F)))
# The second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_MASK = _byte_mask(b"\x80\x81\x9a\xa0\xc2")


class TextEncoder:
    """Encodes full texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE tokenizer encodes each pre-token independently, so texts are split where
    its regex is guaranteed to split and the ids of recent words are cached. Any other tokenizer
    receives the texts unchanged. Truncation and padding are always disabled.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._forget_words()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def largest_id(self) -> int:
        return max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._splits_by_pattern:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

        if len(self._words) > MAX_CACHED_WORDS or self._words.nbytes > MAX_CACHED_BYTES:
            self._forget_words()
        words = split_at_boundaries(texts, self._certain_splits)
        cache_idx = (
            pc.index_in(words.distinct, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.distinct.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        return words.expand(self._ids.take(cache_idx))

    def _forget_words(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then map the token ids back to words by byte offset."""
        word_offsets, ids = to_utf8_buffers(words)[0], []
        for chunk in slices_by_size(np.diff(word_offsets), _BYTES_PER_CALL):
            batch = [words[chunk].to_numpy(False).tolist()]
            (encoding,) = self.tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
        ids = np.array(ids, np.int32)
        return arrays.to_lists(
            np.searchsorted(arrays.lengths_to_offsets(self._widths[ids]), word_offsets),
            ids,
        )

    def _certain_splits(self, data: np.ndarray) -> np.ndarray:
        """Flag safe split points: after a letter run, before a whitespace run, after a lone LF."""
        splits = self._splits_between.take(
            np.roll(data, 1).astype(np.uint16) << 8 | data
        )
        after_non_ascii = np.flatnonzero(splits & (np.roll(data, 1) > 0x7F))
        splits[after_non_ascii] = ~_MULTIBYTE_SPACE_MASK[data[after_non_ascii - 2]]
        newlines = np.flatnonzero(splits[:-1] & (data[:-1] == ord("\n")))
        splits[newlines + 1] = _VISIBLE_ASCII_MASK[data[newlines + 1]]
        return splits

    @cached_property
    def _splits_between(self) -> np.ndarray:
        table = np.outer(_LETTER_MASK, _VISIBLE_ASCII_MASK & ~_LETTER_MASK)
        table |= np.outer(
            _VISIBLE_ASCII_MASK | (np.arange(256) > 0x7F), _byte_mask(b" \n")
        )
        for token in self.tokenizer.get_added_tokens_decoder().values():
            token_bytes = list(token.content.encode())
            table[token_bytes[:-1], token_bytes[1:]] = False
        return table.ravel()

    @cached_property
    def _widths(self) -> np.ndarray:
        """The byte length of each token's text, indexed by token id."""
        vocabulary = self.tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    @cached_property
    def _splits_by_pattern(self) -> bool:
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            config.get("normalizer") is None
            and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(map(model.get, unsupported_options))
            and all(character in model["vocab"] for character in ByteLevel.alphabet())
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or any(map(str.isspace, token["content"]))
                for token in config.get("added_tokens", ())
            )
        )
