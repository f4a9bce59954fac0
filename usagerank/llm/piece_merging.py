"""Vectorized byte-pair encoding (BPE) merges over many words, stored as flat symbol arrays.

A word takes one round per merge, so the cost is quadratic in its length. Long words are therefore
processed as overlapping windows. The result is exact: a token sequence is a word's encoding if and
only if every adjacent pair is the encoding of its own symbols, so two encodings that have the same
token at the same position can be spliced there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd

from usagerank.llm.arrays import lengths_to_offsets

ABSORBED = -1
WINDOW, OVERLAP = 128, 32

_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules, mapping each symbol pair to its rank (lowest first) and merged symbol."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self._pairs = pd.Index([left << 32 | right for left, right in merges], np.int64)
        # A missing pair has index -1, which selects the trailing sentinel entry.
        entries = np.array([*merges.values(), (_NO_RANK, ABSORBED)], np.int64)
        self._ranks, self._results = entries.T.copy()

    def merge(self, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Apply merges within each word until no mergeable pair remains. Words must be non-empty.

        A merged symbol is stored at its first position, and its other positions are ``ABSORBED``.
        """
        result = np.full(len(symbols), ABSORBED, np.int64)
        lengths = np.diff(offsets)
        is_short = lengths <= WINDOW
        positions = np.flatnonzero(np.repeat(is_short, lengths))
        self._merge_in_rounds(lengths[is_short], symbols[positions], positions, result)

        spans = list(map(slice, offsets[:-1][~is_short], offsets[1:][~is_short]))
        words = [symbols[span].astype(np.int64) for span in spans]
        cache = self._merge_windows(
            word[i : i + WINDOW]
            for word in words
            for i in range(0, len(word), WINDOW - OVERLAP)
        )
        for span, word in zip(spans, words):
            self._join_windows(word, cache, result[span])
        return result

    def _merge_windows(self, windows: Iterable[np.ndarray]) -> dict[bytes, np.ndarray]:
        """Return the merged symbols of each distinct window, keyed by the window's bytes."""
        contents = list({window.tobytes() for window in windows})
        symbols = np.frombuffer(b"".join(contents), np.int64).copy()
        lengths = np.array(
            [len(content) // symbols.itemsize for content in contents], np.int64
        )
        result = np.full(len(symbols), ABSORBED, np.int64)
        self._merge_in_rounds(lengths, symbols, np.arange(len(symbols)), result)
        return dict(zip(contents, np.split(result, lengths_to_offsets(lengths)[1:])))

    def _join_windows(
        self, word: np.ndarray, cache: dict[bytes, np.ndarray], result: np.ndarray
    ) -> None:
        cursor = 0
        while cursor < len(word):
            for start, stop in _next_windows(result, cursor):
                window = word[start:stop]
                if window.tobytes() not in cache:
                    cache.update(self._merge_windows([window]))
                merged = cache[window.tobytes()]
                overlap = result[start:cursor]
                matches = np.flatnonzero(
                    (overlap != ABSORBED) & (overlap == merged[: cursor - start])
                )
                if start == 0 or len(matches):
                    splice_offset = matches[0] if start else 0
                    cursor = start + len(merged)
                    result[start + splice_offset : cursor] = merged[splice_offset:]
                    break

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _merge_in_rounds(
        self,
        lengths: np.ndarray,
        symbols: np.ndarray,
        positions: np.ndarray,
        result: np.ndarray,
    ) -> None:
        """Merge the leftmost lowest-rank pair of every word in each round, filling ``result``."""
        pairs = self._find(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            pairs[offsets[1:] - 1] = -1
            rank_keys = self._ranks[pairs] << 32 | np.arange(len(pairs))
            min_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
            can_merge = min_keys >> 32 < _NO_RANK
            merge_indices = min_keys[can_merge] & 0xFFFFFFFF
            symbols[merge_indices] = self._results[pairs[merge_indices]]

            is_active = np.repeat(can_merge, lengths)
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = symbols[finished]
            is_active[merge_indices + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            pairs = pairs[active]
            positions = positions[active]
            lengths = lengths[can_merge] - 1

            merge_indices += lengths_to_offsets(lengths)[:-1] - offsets[:-1][can_merge]
            changed = np.concatenate([merge_indices - 1, merge_indices])
            pairs[changed] = self._find(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )


def _next_windows(merged: np.ndarray, cursor: int) -> Iterator[tuple[int, int]]:
    """Yield windows past ``cursor``: the fixed-stride one, then ever wider token-aligned ones.

    The fixed-stride window fails when misaligned with a repeating pattern, such as a run of spaces.
    The fallback windows then repeat too, so each is merged only once.
    """
    stride, lookback = WINDOW - OVERLAP, OVERLAP
    start = max(0, cursor - OVERLAP) // stride * stride
    yield start, start + WINDOW
    while True:
        start = max(0, cursor - lookback)
        lookback = 2 * lookback
        while merged[start] == ABSORBED:
            start -= 1
        yield start, cursor + stride
