"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The sentencepiece library is only used to load the model. Texts are split into words at boundaries
no piece can span. Each distinct word is encoded once per batch, then ids are reassembled per text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from usagerank.llm import arrays
from usagerank.llm.piece_merging import ABSORBED, MergeTable
from usagerank.llm.texts import (
    split_at_boundaries,
    from_utf8_buffers,
    map_texts,
    slices_by_size,
    to_utf8_buffers,
)
from usagerank.shipping import distribute_package

SPACE_MARK = "▁"

_DECODE_BATCH_IDS = 1 << 20

# Validation inputs that detect normalisation, whitespace trimming or an unsupported model type.
_PROBE_TEXTS = ("  Unremarkable  internationalisation,\t\n1234 ", "Ａﬁ é \U000e0041")


@dataclass(frozen=True)
class PieceModel:
    """An array-backed tokenizer. A symbol is either a piece id or ``size`` plus a code point."""

    size: int
    end_id: int
    unknown_id: int
    merges: MergeTable
    characters: pd.Series
    """The id of each single-character piece, indexed by code point."""
    joinable: np.ndarray
    """For each pair of bytes, whether the second can continue a piece or a character."""
    byte_ids: np.ndarray
    surfaces: pa.Array
    """The decoded bytes for each id, with U+FFFD appended as the last entry."""

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a BPE model with byte fallback and no normalisation, rejecting any other model."""
        processor = SentencePieceProcessor(model_file=path)
        vocab_size = processor.get_piece_size()
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(index).replace(SPACE_MARK, " "): index
            for index in range(vocab_size)
            if not any(is_special(index) for is_special in checks)
        }

        surfaces = [processor.decode([index]).encode() for index in range(vocab_size)]
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for piece, index in vocab.items():
            surfaces[index] = piece_bytes = piece.encode()
            joinable[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        for byte, index in enumerate(byte_ids):
            surfaces[index] = bytes([byte])

        model = cls(
            vocab_size,
            processor.eos_id(),
            processor.unk_id(),
            _build_merge_table(vocab, processor.get_score(list(range(vocab_size)))),
            pd.Series(
                {ord(piece): index for piece, index in vocab.items() if len(piece) == 1}
            ),
            joinable,
            byte_ids,
            pa.array([*surfaces, "�".encode()]),
        )
        expected = [[*processor.encode(text), model.end_id] for text in _PROBE_TEXTS]
        if model.encode_batch(pa.array(_PROBE_TEXTS)).to_pylist() != expected:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return model

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation and append the EOS id.

        A null or empty text yields only the EOS id. When pairs tie on score, the leftmost merges
        first. The ids depend only on the text, so duplicate rows get the same ids regardless of
        other columns.
        """
        return map_texts(self.encode_batch, text, "array<int>")

    def count(self, text: Column | str) -> Column:
        """Count the ids that :meth:`encode` produces without transferring them to the JVM."""
        return map_texts(
            lambda texts: pc.list_value_length(self.encode_batch(texts)), text, "int"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text.

        Control ids and null or empty arrays decode to an empty string. Null and out-of-vocabulary
        ids are treated as the unknown id. Each invalid UTF-8 byte is replaced with U+FFFD. An
        encode/decode round trip is lossless, except that U+2581 becomes a space.
        """

        @arrow_udf("string")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            batches = slices_by_size(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(),
                _DECODE_BATCH_IDS,
            )
            return pa.concat_arrays(
                [self.decode_batch(id_lists[batch]) for batch in batches]
            )

        distribute_package(SparkSession.active())
        return decode_udf(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single pass, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["ids", "decoded"]
            )

        return map_texts(
            encode_and_decode, text, "struct<ids: array<int>, decoded: string>"
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        words = split_at_boundaries(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), self._word_starts
        )
        offsets, ids = arrays.flatten(words.expand(self._encode_words(words.distinct)))
        ids_with_eos = np.insert(ids, offsets[1:], self.end_id)
        return arrays.to_lists(offsets + np.arange(len(offsets)), ids_with_eos)

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        offsets, ids = arrays.flatten(id_lists)
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown_id).astype(
            np.int32
        )
        byte_values = np.full(self.size + 1, -1, np.int16)
        byte_values[self.byte_ids] = np.arange(256)
        ids[_find_invalid_utf8_bytes(offsets, byte_values[ids])] = self.size
        token_offsets, data = to_utf8_buffers(self.surfaces.take(ids))

        # Strip the prefix space added during encoding, unless it is from a byte or unknown token.
        starts = token_offsets[offsets]
        nonempty_starts = starts[:-1][np.diff(starts) > 0]
        first_ids = ids[np.searchsorted(token_offsets, nonempty_starts, "right") - 1]
        is_normal_piece = (byte_values[first_ids] < 0) & (first_ids != self.unknown_id)
        to_strip = nonempty_starts[
            is_normal_piece & (data[nonempty_starts] == ord(" "))
        ]
        return from_utf8_buffers(
            starts - np.searchsorted(to_strip, starts), np.delete(data, to_strip)
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        return ~self.joinable.ravel().take(
            np.roll(data, 1).astype(np.uint16) << 8 | data
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as token ids, using byte fallback for out-of-vocabulary characters."""
        byte_offsets, data = to_utf8_buffers(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        indices = self.characters.index.get_indexer(code_points.astype(np.int64))
        symbols = np.where(
            indices < 0, self.size + code_points, self.characters.to_numpy()[indices]
        )
        merged = self.merges.merge(
            arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy()), symbols
        )

        is_lead_byte = data & 0xC0 != 0x80
        byte_symbols = merged[np.cumsum(is_lead_byte) - 1]
        needs_fallback = byte_symbols >= self.size
        emit_mask = needs_fallback | is_lead_byte & (byte_symbols != ABSORBED)
        byte_symbols[needs_fallback] = self.byte_ids[data[needs_fallback]]
        offsets = arrays.lengths_to_offsets(emit_mask)[byte_offsets]
        return arrays.to_lists(offsets, byte_symbols[emit_mask].astype(np.int32))


def _build_merge_table(vocab: dict[str, int], scores: list[float]) -> MergeTable:
    """Build a merge rule for every symbol pair that forms a piece, ranked by descending score."""

    def to_symbol(part: str) -> int | None:
        return vocab.get(part, len(scores) + ord(part) if len(part) == 1 else None)

    ranks = np.unique(np.negative(scores), return_inverse=True)[1]
    splits = (
        ((to_symbol(piece[:split_at]), to_symbol(piece[split_at:])), index)
        for piece, index in vocab.items()
        for split_at in range(1, len(piece))
    )
    return MergeTable(
        {pair: (ranks[index], index) for pair, index in splits if None not in pair}
    )


def _find_invalid_utf8_bytes(
    offsets: np.ndarray, byte_values: np.ndarray
) -> np.ndarray:
    """Return the indices of byte tokens that do not form valid UTF-8 with adjacent byte tokens."""
    indices = np.flatnonzero(byte_values >= 0x80)
    run_starts = np.flatnonzero(
        (np.diff(indices, prepend=-2) > 1) | np.isin(indices, offsets)
    )
    runs = np.insert(byte_values[indices].astype(np.uint8), run_starts, 0)
    # This round trip replaces each invalid byte with a question mark and preserves valid bytes.
    sanitized = runs.tobytes().decode(errors="surrogateescape").encode(errors="replace")
    return indices[(np.frombuffer(sanitized, np.uint8) != runs)[runs != 0]]
