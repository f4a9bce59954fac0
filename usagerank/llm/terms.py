"""Feature hashing of text terms into a fixed number of slots.

Terms are words, their prefix stems, and repeats of either within a short window. Stems let a rare
inflection share signal with related words. Repeats distinguish occasional use of a stem in benign
text from a concentrated burst, regardless of how much other text surrounds it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from usagerank.functions.hashing import splitmix64
from usagerank.llm import arrays
from usagerank.llm.texts import (
    SLICE_BYTES,
    Words,
    from_utf8_buffers,
    hash_strings,
    slices_by_size,
    split_words,
    to_utf8_buffers,
)

SLOT_BITS = 22
STEM_LETTERS = (3, 4, 5, 7)
REPEAT_WITHIN_WORDS = 64

_MAX_SLOT = (1 << SLOT_BITS) - 1
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_ASCII_SYMBOLS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


class TermIndex(NamedTuple):
    """Inverted index from each of the sorted hash ``slots`` to the texts with a term in it."""

    texts: int
    slots: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, wanted: np.ndarray | None = None) -> TermIndex:
        """Build an index over full texts. Pass ``wanted`` slots to skip most other slots."""
        chunks = slices_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        keys = np.concatenate(
            [_occurrences(texts[chunk], wanted) + chunk.start for chunk in chunks]
        )
        keys.sort()
        keys = keys[np.diff(keys, prepend=-1) != 0]
        starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        fields = keys[starts] >> 32, np.append(starts, len(keys)), keys
        return cls(len(texts), *(field.astype(np.int32) for field in fields))

    def entries(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the postings as parallel arrays of text indices and indices into ``slots``."""
        starts, stops = (
            self.offsets[self.slots.searchsorted(slots, s)] for s in ("left", "right")
        )
        offsets = arrays.lengths_to_offsets(stops - starts)
        slot_idx = arrays.offsets_to_segment_ids(offsets)
        text_idx = self.holders[
            np.arange(len(slot_idx)) + (starts - offsets[:-1])[slot_idx]
        ]
        return text_idx.astype(np.intp), slot_idx


def _hash_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased words and the hash slots of each distinct word and its stems."""
    lowered = pc.utf8_lower(texts)
    offsets, data = to_utf8_buffers(
        pc.replace_substring_regex(lowered, _NON_ASCII_SYMBOL_PATTERN, " ")
    )
    words = split_words(from_utf8_buffers(offsets, _ASCII_SYMBOLS_TO_SPACE[data]))
    hashes = [hash_strings(words.distinct)]
    for stem_length in STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(
            words.distinct, 0, stem_length
        ).dictionary_encode()
        hashes.append(
            splitmix64(hash_strings(stems.dictionary))[stems.indices.to_numpy()]
        )
    return words, (np.stack(hashes) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _occurrences(texts: pa.Array, wanted: np.ndarray | None) -> np.ndarray:
    """Return ``slot << 32 | text_index`` per term occurrence. Repeats use ``_MAX_SLOT - slot``."""
    words, slots = _hash_words(texts)
    slot_position_keys = (slots << 32).take(words.codes, axis=1) | np.arange(
        len(words.codes)
    )
    if wanted is not None:
        is_wanted = np.isin(slots, np.append(wanted, _MAX_SLOT - wanted), kind="table")
        slot_position_keys = slot_position_keys[is_wanted.take(words.codes, axis=1)]
    sorted_keys = np.sort(slot_position_keys, axis=None)
    text_idx = arrays.offsets_to_segment_ids(words.offsets).take(
        sorted_keys & 0xFFFFFFFF
    )
    gaps = np.diff(sorted_keys)
    # A short word produces the same stem at several lengths, so a zero gap is not a repeat.
    repeats = np.flatnonzero(
        (gaps > 0) & (gaps <= REPEAT_WITHIN_WORDS) & (np.diff(text_idx) == 0)
    )
    slots = np.append(sorted_keys >> 32, _MAX_SLOT - (sorted_keys[repeats] >> 32))
    return slots << 32 | np.append(text_idx, text_idx[repeats])
