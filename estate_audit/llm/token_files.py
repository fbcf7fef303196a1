"""Binary token id files with fixed-width bit packing, for training data loaders.

File layout (all little-endian):

    blocks      up to IDS_PER_BLOCK ids each, at the minimum bit width for the vocabulary
    block index (token offset, byte offset) per block plus an end sentinel, as int64
    doc index   (doc_id, token offset) per document plus an end sentinel, as int64
    trailer     block count, document count, count of leading null doc_ids, bit width, magic bytes

Each task attempt writes a uniquely named file, and a dataset consists of only the files in its
manifest, which Spark commits last. Failed or retried tasks thus add no partial or duplicate data.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from estate_audit.llm.batches import (
    SLICE_SIZE,
    RaggedArray,
    set_default_arrow_batch_size,
    slice_bounds,
    sanitized_text,
)
from estate_audit.llm.byte_bpe import Encoder, Vocabulary
from estate_audit.storage import files
from estate_audit.storage.tables import read_table, write_table

IDS_PER_BLOCK = 65_536

_TRAILER_FORMAT = "<4q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MAGIC_BYTES = b"PACKIDS1"
_OPENING_CHARACTERS = 32

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    eos_id: int,
    text_per_file: int = 2**26,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write the ids in ``doc_id`` order.

    A single shuffle range-partitions the texts by id, averaging ``text_per_file`` bytes per
    partition, and each partition becomes a file. A null or empty text yields only the EOS id. Null
    ids come first. Rows with duplicate ids are all written, ordered by text; a hot id can span
    several files. Other columns are ignored. An empty table produces an empty manifest.
    """
    if not 0 <= eos_id < len(vocabulary):
        raise ValueError(f"the end id {eos_id} is not in the vocabulary")
    bits = max(1, (len(vocabulary) - 1).bit_length())
    output_dir = files.qualify_path(docs.sparkSession, output_dir)
    set_default_arrow_batch_size(docs.sparkSession)

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                ids = encoder(batch["text"][start:end])
                ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_id)
                yield batch["doc_id"][start:end], RaggedArray.of_lengths(
                    ids_with_eos, ids.lengths + 1
                )

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06}-{uuid.uuid4().hex}.ids"
        file_system, path = _resolve_filesystem(f"{output_dir}/ids")
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{file_name}") as sink:
            n_tokens = _write_file(
                sink, encode_batches(chain([first_batch], batches)), bits
            )
        yield pa.record_batch(
            {"number": [partition_id], "name": [file_name], "n_tokens": [n_tokens]}
        )

    texts = docs.select(docs["doc_id"].cast("long"), sanitized_text().alias("text"))
    num_partitions = (
        1
        + (texts.selectExpr("sum(octet_length(text))").first()[0] or 0) // text_per_file
    )
    # Prefixes sort like the full texts and keep the sample for the range boundaries small.
    partitioned_df = texts.repartitionByRange(
        num_partitions, "doc_id", substring("text", 1, _OPENING_CHARACTERS)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    written_files = sorted_df.mapInArrow(
        write_partition, "number long, name string, n_tokens long"
    )
    manifest = written_files.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY number) - n_tokens AS start"
    )
    write_table(manifest, f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    The ids are an array or, with ``as_bytes``, binary little-endian unsigned 32-bit integers.
    """
    input_dir = files.qualify_path(spark, input_dir)

    def read_files(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{input_dir}/ids/{entry['name']}") as file:
                slice_ids = file.starts[:-1] // SLICE_SIZE
                for start, end in pairwise(
                    [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
                ):
                    offsets = file.starts[start : end + 1]
                    ids = RaggedArray(
                        file.read(offsets[0], offsets[-1]).view("<i4"),
                        offsets - offsets[0],
                    )
                    values = ids.to_bytes("<u4") if as_bytes else ids.to_arrow()
                    columns = [
                        file.doc_ids[start:end],
                        entry["start"] + offsets[:-1],
                        values,
                    ]
                    yield pa.record_batch(columns, ["doc_id", "start", "token_ids"])

    manifest = read_table(spark, f"{input_dir}/manifest")
    partitioned_manifest = manifest.repartitionByRange(
        max(1, manifest.count()), "number"
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return partitioned_manifest.mapInArrow(
        read_files, f"doc_id long, start long, token_ids {ids_type}"
    )


class TokenFile:
    """Random access to a token file without Spark. Reads only the indexes and requested blocks."""

    def __init__(self, location: str):
        file_system, path = _resolve_filesystem(location)
        self._source = file_system.open_input_file(path)
        trailer_offset = self._source.size() - _TRAILER_BYTES
        trailer = (
            self._source.read_at(_TRAILER_BYTES, trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(_MAGIC_BYTES):
            self._source.close()
            raise ValueError(f"{location} is not a complete token file")
        num_blocks, num_docs, num_null_ids, self.bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        index_size = 16 * (num_blocks + num_docs + 2)
        indexes = np.frombuffer(
            self._source.read_at(index_size, trailer_offset - index_size), "<i8"
        ).reshape(-1, 2)
        self._block_starts, self._block_offsets = indexes[: num_blocks + 1].T.copy()
        doc_ids, self.starts = indexes[num_blocks + 1 :].T.copy()
        self.doc_ids = pa.array(doc_ids[:-1], mask=np.arange(num_docs) < num_null_ids)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._source.close()

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at zero-based ``index`` in this file."""
        return self.read(self.starts[index], self.starts[index + 1])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)`` in this file."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(f"the file has no positions {start} to {end}")
        first_block = np.searchsorted(self._block_starts, start, "right") - 1
        chunks = [np.empty(0, "<u4")]
        for block in range(first_block, np.searchsorted(self._block_starts, end)):
            offset, next_offset = self._block_offsets[block : block + 2]
            count = self._block_starts[block + 1] - self._block_starts[block]
            chunks.append(
                unpack(
                    self._source.read_at(next_offset - offset, offset), self.bits, count
                )
            )
        return np.concatenate(chunks)[start - self._block_starts[first_block] :][
            : end - start
        ]


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids below ``2**bits`` into ``bits`` bits each, least significant bit first.

    A group of eight ids fills exactly ``bits`` bytes, so each position is vectorized across groups.
    """
    groups = np.pad(ids, (0, -len(ids) % 8)).astype(np.uint64).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for position in range(8):
        byte_offset, shift = divmod(position * bits, 8)
        shifted = groups[:, position] << np.uint64(shift)
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> np.uint64(8 * byte)).astype(
                np.uint8
            )
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from the output of ``pack``."""
    groups = np.empty(((count + 7) // 8, 8), "<u4")
    padded = packed + bytes(bits + 8)
    for position in range(8):
        byte_offset, shift = divmod(position * bits, 8)
        words = np.ndarray(len(groups), "<u8", padded, byte_offset, (bits,))
        groups[:, position] = (words >> np.uint64(shift)) & np.uint64(2**bits - 1)
    return groups.ravel()[:count]


def _write_file(
    sink: pa.NativeFile, batches: Iterable[tuple[pa.Array, RaggedArray]], bits: int
) -> int:
    """Stream documents into a file and return the number of tokens written."""
    block_sizes = [(0, 0)]
    doc_id_chunks = []
    lengths = [[0]]
    for doc_ids, token_ids in batches:
        doc_id_chunks.append(doc_ids)
        lengths.append(token_ids.lengths)
        for start in range(0, len(token_ids.values), IDS_PER_BLOCK):
            block = token_ids.values[start : start + IDS_PER_BLOCK]
            block_sizes.append((len(block), sink.write(pack(block, bits))))
    doc_ids = pa.concat_arrays(doc_id_chunks)
    starts = np.cumsum(np.concatenate(lengths))
    doc_index = np.column_stack([np.append(doc_ids.fill_null(0).to_numpy(), 0), starts])
    sink.write(
        np.concatenate([np.cumsum(block_sizes, axis=0), doc_index])
        .astype("<i8")
        .tobytes()
    )
    sink.write(
        struct.pack(
            _TRAILER_FORMAT,
            len(block_sizes) - 1,
            len(doc_ids),
            doc_ids.null_count,
            bits,
            _MAGIC_BYTES,
        )
    )
    return int(starts[-1])


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a plain or Hadoop-style (not percent-encoded) path to an Arrow file system and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), location.removeprefix("file://").removeprefix(
            "file:"
        )
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
