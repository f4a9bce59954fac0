"""Store token ids as Arrow stream files of fixed-length sequences for zero-copy reads in training.

Documents are concatenated in id order and packed into sequences. Each row of a file contains

- ``input_ids``: a fixed-size list of 16-bit or, for larger vocabularies, 32-bit ids,
- ``attention_mask``: a fixed-size list of booleans, false on the padding at the end of a file,
- ``documents``: the id, offset and length of each document that starts in this sequence.

The folder's ``manifest.parquet`` lists the files in order. Every task attempt writes to a unique
file name and only files in the manifest are read, so failed or retried tasks are safe.
"""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from usagerank.llm import arrays
from usagerank.llm.texts import BATCH_BYTES, slices_by_size, sanitize_text
from usagerank.llm.tokenizing import TextEncoder
from usagerank.operators.ordering import running_totals
from usagerank.runtime import materialize
from usagerank.shipping import distribute_package
from usagerank.sources import files

MANIFEST = "manifest.parquet"

_MANIFEST_SCHEMA = (
    "task int, number int, file string, documents long, sequences long, tokens long"
)
_DOCUMENT_TYPE = pa.struct(
    [("id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())]
)
_ENCODE_BATCH_BYTES = 2 * BATCH_BYTES
_READ_BATCH_IDS = 1 << 20


class TokenFile:
    """Random access to the sequences of one file. Local files are memory-mapped (zero-copy)."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        if isinstance(filesystem, fs.LocalFileSystem):
            source = pa.memory_map(path)
        else:
            source = filesystem.open_input_stream(path)
        with source:
            self.table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return len(self.table)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        ids = self.table["input_ids"][index]
        mask = self.table["attention_mask"][index]
        return ids.values.to_numpy(), mask.values

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``(id, start, ids, crc32)``, with ``start`` offset by ``first_token``."""
        sequences = self.table["input_ids"]
        tokens = pc.list_flatten(sequences)
        doc_metadata = self.table["documents"].combine_chunks()
        doc_ids, offsets, lengths = doc_metadata.flatten().flatten()
        rows = doc_metadata.value_parent_indices().to_numpy()
        lengths = lengths.to_numpy()
        starts = rows * sequences.type.list_size + offsets.to_numpy()
        for chunk in slices_by_size(lengths, _READ_BATCH_IDS):
            bounds = arrays.lengths_to_offsets(lengths[chunk])
            values = (
                tokens.slice(starts[chunk.start], bounds[-1]).to_numpy().astype("<i4")
            )
            yield pa.record_batch(
                {
                    "id": doc_ids[chunk],
                    "start": first_token + starts[chunk],
                    "ids": arrays.to_lists(bounds, values),
                    "crc32": list(map(zlib.crc32, np.split(values, bounds[1:-1]))),
                }
            )


class _DocumentBatch(NamedTuple):
    """The ids, token counts and concatenated tokens of consecutive documents."""

    ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class TokenWriter:
    """Tokenizes documents using a tokenizers JSON file and appends ``end_id`` to each.

    Documents are range-partitioned by id. Each partition is written as one file, or as several
    files of about ``file_tokens`` tokens.
    """

    tokenizer_path: str
    end_id: int
    sequence_length: int = 2048
    file_tokens: int = 1 << 26

    def __post_init__(self) -> None:
        if self.end_id < 0 or min(self.sequence_length, self.file_tokens) < 1:
            raise ValueError(
                "end_id must not be negative, and the lengths must be positive"
            )

    def write(
        self,
        documents: DataFrame,
        folder: str,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Write the token files and return their manifest. Raise if a manifest already exists.

        A null or empty text produces only ``end_id``, and a long text spans multiple sequences.
        Document ids are integers; null ids sort first, and rows with duplicate ids are all written,
        ordered by text. Other columns are ignored. Empty input produces an empty manifest.
        """
        spark = documents.sparkSession
        manifest_path = files.join(folder, MANIFEST)
        if files.exists(spark, manifest_path):
            raise FileExistsError(manifest_path)
        files.make_dirs(spark, folder)
        distribute_package(spark)

        encoder = TextEncoder(self.tokenizer_path)
        dtype = (
            np.uint16 if max(encoder.largest_id, self.end_id) < 1 << 16 else np.uint32
        )
        broadcast_encoder = spark.sparkContext.broadcast(encoder)
        write_files = partial(
            self._write_files, broadcast_encoder, dtype, files.uri(spark, folder)
        )
        file_stats = materialize(
            documents.select(
                col(id_column).cast("long").alias("id"), col(text).alias("text")
            )
            .repartitionByRange("id")
            .sortWithinPartitions("id", "text")
            .withColumn("text", sanitize_text("text"))
            .mapInArrow(write_files, _MANIFEST_SCHEMA)
        )
        running_totals(
            file_stats, [], ["task", "number"], ["sequences", "tokens"]
        ).select(
            "file",
            "documents",
            "sequences",
            "tokens",
            (col("running_sequences") - col("sequences")).alias("first_sequence"),
            (col("running_tokens") - col("tokens")).alias("first_token"),
        ).write.parquet(
            manifest_path
        )
        return spark.read.parquet(manifest_path)

    def _write_files(
        self,
        encoder: Broadcast,
        dtype: type,
        folder: str,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id, total_tokens = TaskContext.get().partitionId(), 0

        def assign_file_number(doc_batch: _DocumentBatch) -> int:
            nonlocal total_tokens
            total_tokens += len(doc_batch.tokens)
            return total_tokens // self.file_tokens

        doc_batches = self._encode(encoder.value, dtype, batches)
        for file_number, file_batches in itertools.groupby(
            doc_batches, assign_file_number
        ):
            name = (
                f"tokens-{partition_id:06d}-{file_number:04d}-{uuid.uuid4().hex}.arrows"
            )
            counts = self._write_file(files.join(folder, name), dtype, file_batches)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": np.int32(partition_id),
                        "number": np.int32(file_number),
                        "file": name,
                        **counts,
                    }
                ]
            )

    def _encode(
        self, encoder: TextEncoder, dtype: type, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[_DocumentBatch]:
        for batch in batches:
            for chunk in slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _ENCODE_BATCH_BYTES
            ):
                offsets, ids = arrays.flatten(encoder.encode(batch["text"][chunk]))
                ids_with_eos = np.insert(ids.astype(dtype), offsets[1:], self.end_id)
                yield _DocumentBatch(
                    batch["id"][chunk], np.diff(offsets) + 1, ids_with_eos
                )
            pa.default_memory_pool().release_unused()

    def _write_file(
        self, uri: str, dtype: type, doc_batches: Iterable[_DocumentBatch]
    ) -> dict[str, int]:
        schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), self.sequence_length),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "documents": pa.list_(_DOCUMENT_TYPE),
            },
            {"end_id": str(self.end_id)},
        )
        counts = dict.fromkeys(("documents", "sequences", "tokens"), 0)
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
            sink, schema
        ) as writer:
            for tokens, doc_metadata in self._cut_at_sequences(doc_batches):
                batch = pa.record_batch(
                    self._columns(tokens, doc_metadata), schema=schema
                )
                writer.write_batch(batch)
                for name, written in zip(counts, (doc_metadata, batch, tokens)):
                    counts[name] += len(written)
        return counts

    def _cut_at_sequences(
        self, doc_batches: Iterable[_DocumentBatch]
    ) -> Iterator[tuple[np.ndarray, pa.Table]]:
        """Yield token chunks with the metadata of the documents that start in each.

        Every chunk except the last contains a whole number of sequences.
        """
        tokens, pending_docs = np.zeros(0, np.uint16), []
        for batch in doc_batches:
            starts = len(tokens) + arrays.lengths_to_offsets(batch.lengths)[:-1]
            doc_metadata = pa.concat_tables(
                [
                    *pending_docs,
                    pa.table(
                        {"start": starts, "id": batch.ids, "length": batch.lengths}
                    ),
                ]
            )
            tokens = np.concatenate([tokens, batch.tokens])
            aligned_length = len(tokens) - len(tokens) % self.sequence_length
            num_started = np.searchsorted(
                doc_metadata["start"].to_numpy(), aligned_length
            )
            if aligned_length:
                yield tokens[:aligned_length], doc_metadata[:num_started]
            remaining = doc_metadata[num_started:].combine_chunks()
            pending_docs = [
                remaining.set_column(
                    0, "start", pc.subtract(remaining["start"], aligned_length)
                )
            ]
            tokens = tokens[aligned_length:]
        if len(tokens):
            yield tokens, pending_docs[0]

    def _columns(self, tokens: np.ndarray, doc_metadata: pa.Table) -> list[pa.Array]:
        length = self.sequence_length
        padded = np.pad(tokens, (0, -len(tokens) % length), constant_values=self.end_id)
        rows, offsets = np.divmod(doc_metadata["start"].to_numpy(), length)
        fields = (
            doc_metadata["id"].combine_chunks(),
            offsets,
            doc_metadata["length"].to_numpy(),
        )
        return [
            pa.FixedSizeListArray.from_arrays(padded, length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(tokens), length
            ),
            arrays.to_lists(
                np.searchsorted(rows, np.arange(len(padded) // length + 1)),
                pa.StructArray.from_arrays(fields, fields=list(_DOCUMENT_TYPE)),
            ),
        ]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(id, start, ids, crc32)`` for every written document.

    ``start`` is the document's global token offset. The checksum is computed over its token ids as
    little-endian 32-bit integers.
    """
    folder_uri = files.uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            token_file = TokenFile(files.join(folder_uri, entry["file"]))
            yield from token_file.documents(entry["first_token"])

    distribute_package(spark)
    manifest = spark.read.parquet(files.join(folder, MANIFEST)).select(
        "file", "first_token"
    )
    partitioned_by_file = manifest.repartitionByRange(
        max(1, manifest.count()), "first_token"
    )
    return partitioned_by_file.mapInArrow(
        read_partition, "id long, start long, ids array<int>, crc32 long"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's s3a scheme to s3."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
