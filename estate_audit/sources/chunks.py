"""Split JSON and CSV files of any size into small, standalone chunks of the same format.

Spark splits a file at a candidate record separator: a closing brace or a newline. Whether that is a
real record boundary depends on all preceding text. A first pass therefore computes each split's
parser state transition independently, for both a quoted and an unquoted starting state. Chaining
the transitions gives the actual starting state of every split, and a second pass then chunks each
split independently at record boundaries. No task buffers more than a chunk, and chunks are parsed
and validated by the same expressions as uploaded files.
"""

from __future__ import annotations

import codecs
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 2**16
# A file is treated as malformed if any record exceeds this size.
MAX_RECORD_BYTES = 2**27
_CHUNKS_PER_SPLIT = 2**22
_CHUNKS_PER_BATCH = 64
_COMPRESSED_SUFFIXES = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)

# Whether the parser is inside quotes, and its brace nesting depth.
ParserState = tuple[bool, int]
_BETWEEN_RECORDS = (False, 0)

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_CSV_CELL = re.compile(rb'(?:"[^"]*(?:""[^"]*)*("?))?[^,]*(?:,|\Z)')

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Syntax:
    """Splitting rules for a format, and the prefix and suffix that make a mid-file chunk parseable.

    If ``opening`` is None, the file's first record is its header and is used as the prefix.
    """

    separator: bytes
    step: Callable[[ParserState, bytes], ParserState]
    opening: bytes | None
    closing: bytes


def _advance_json_state(state: ParserState, fragment: bytes) -> ParserState:
    is_quoted, depth = state
    parts = _ESCAPE.sub(b"", fragment).split(b'"')
    depth += b"".join(parts[is_quoted::2]).count(b"{")
    is_quoted ^= len(parts) % 2 == 0
    return is_quoted, depth - (not is_quoted)


def _advance_csv_state(state: ParserState, line: bytes) -> ParserState:
    if b'"' not in line:
        return state
    return any(cell[1] == b"" for cell in _CSV_CELL.finditer(b'"' * state[0] + line)), 0


# The empty placeholder record lets a chunk start with either a comma or a closing bracket.
JSON = Syntax(b"}", _advance_json_state, opening=b"[{}", closing=b"]")
CSV = Syntax(b"\n", _advance_csv_state, opening=None, closing=b"")


@dataclass(frozen=True)
class _Split:
    """Metadata needed to chunk a split. ``file_end`` is appended to the file's last fragment."""

    first_chunk: int
    state: ParserState
    fragments: int
    opening: bytes
    starts_file: bool
    file_end: bytes | None


@dataclass(frozen=True)
class Chunks:
    """Rows of ``chunk_no``, ``starts_file`` and ``content``, numbered by file name and offset.

    A record that spans splits forms its own chunk. It is emitted as several rows with a ``piece``
    number, which ``reassemble_chunks`` concatenates. ``is_broken`` is true if a file is empty or
    has an unclosed quote or brace, which is detected before any chunk is produced.
    """

    rows: DataFrame
    has_pieces: bool
    is_broken: bool


def read_file_chunks(spark: SparkSession, location: str, syntax: Syntax) -> Chunks:
    """Read a file or folder as chunks. Collects one small summary row per split to the driver."""
    text_df = spark.read.text(
        location, lineSep=syntax.separator.decode(), recursiveFileLookup=True
    )
    fragments_df = text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        "binary(value)",
    )
    summaries_df = fragments_df.mapInArrow(
        lambda batches: _summarize_splits(batches, syntax),
        "path string, size long, start long, fragments long, bytes long, ends array<array<long>>, "
        "header binary",
    )
    splits = dict(_resolve_split_states(sorted(summaries_df.collect()), syntax))
    chunks_df = fragments_df.mapInArrow(
        lambda batches: _iter_chunk_batches(batches, splits, syntax),
        "chunk_no long, piece long, starts_file boolean, content binary",
    )
    complete_file_count = sum(split.file_end is not None for split in splits.values())
    return Chunks(
        chunks_df.withColumn("content", col("content").cast("string")),
        has_pieces=any(split.state != _BETWEEN_RECORDS for split in splits.values()),
        is_broken=complete_file_count < max(len(text_df.inputFiles()), 1),
    )


def reassemble_chunks(pieces_df: DataFrame) -> DataFrame:
    """Concatenate rows that have a ``piece`` number into complete chunks."""
    # Forward-fill chunk_no from each record's first piece. There are at most two pieces per split.
    chunk_numbers_df = pieces_df.selectExpr(
        "piece", "max(chunk_no) OVER (ORDER BY piece) AS chunk_no"
    )
    return (
        pieces_df.drop("chunk_no")
        .join(chunk_numbers_df, "piece")
        .groupBy("chunk_no")
        .agg(
            expr("bigint(NULL) AS piece"),
            expr("any(starts_file) AS starts_file"),
            expr(
                "array_join(array_sort(collect_list(struct(piece, content))).content, '') AS content"
            ),
        )
    )


def _group_by_split(batches: Batches) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *(column.to_numpy(False).tolist() for column in batch.columns)
            )

    for split_key, split_rows in groupby(iter_rows(), itemgetter(0, 1, 2)):
        yield split_key, map(itemgetter(3), split_rows)


def _summarize_splits(batches: Batches, syntax: Syntax) -> Batches:
    """Compute each split's final parser state for both an unquoted and a quoted starting state."""
    for (path, size, start), fragments in _group_by_split(batches):
        from_unquoted, from_quoted, count, length = (False, 0), (True, 0), 0, 0
        header = b""
        in_header = start == 0 and syntax.opening is None
        for count, fragment in enumerate(fragments, 1):
            from_unquoted, from_quoted = syntax.step(
                from_unquoted, fragment
            ), syntax.step(from_quoted, fragment)
            length += len(fragment) + len(syntax.separator)
            if in_header:
                header += fragment + syntax.separator
                is_complete = from_unquoted == _BETWEEN_RECORDS and header.strip(
                    b"\r\n"
                )
                in_header = not is_complete and len(header) < CHUNK_BYTES
        end_states = [
            [int(is_quoted), depth] for is_quoted, depth in (from_unquoted, from_quoted)
        ]
        summary = dict(
            path=path,
            size=size,
            start=start,
            fragments=count,
            bytes=length,
            ends=end_states,
        )
        yield pa.RecordBatch.from_pylist([summary | {"header": header}])


def _resolve_split_states(
    summaries: list, syntax: Syntax
) -> Iterator[tuple[tuple[str, int], _Split]]:
    first_chunk = 0
    for path, group in groupby(summaries, itemgetter("path")):
        file_splits, state = list(group), _BETWEEN_RECORDS
        # Spark strips a byte order mark and a trailing separator; only the sizes reveal this.
        # A compressed file's size doesn't reflect its text length and could match by chance.
        dropped_bytes = file_splits[0].size - sum(split.bytes for split in file_splits)
        is_uncompressed = not path.lower().endswith(_COMPRESSED_SUFFIXES)
        trailing_sep = (
            syntax.separator
            if is_uncompressed and dropped_bytes in (0, len(codecs.BOM_UTF8))
            else b""
        )
        expected_eof_state = (
            _BETWEEN_RECORDS if trailing_sep else syntax.step(_BETWEEN_RECORDS, b"")
        )
        prefix = syntax.opening or bytes(file_splits[0].header)
        for split in file_splits:
            is_quoted, depth_delta = split.ends[state[0]]
            end_state = bool(is_quoted), state[1] + depth_delta
            file_end = (
                trailing_sep
                if split is file_splits[-1] and end_state == expected_eof_state
                else None
            )
            yield (path, split.start), _Split(
                first_chunk,
                state,
                split.fragments,
                prefix,
                split is file_splits[0],
                file_end,
            )
            state = end_state
            first_chunk = first_chunk + _CHUNKS_PER_SPLIT


def _iter_chunk_batches(
    batches: Batches, splits: dict[tuple, _Split], syntax: Syntax
) -> Batches:
    column_types = dict(
        chunk_no=pa.int64(),
        piece=pa.int64(),
        starts_file=pa.bool_(),
        content=pa.binary(),
    )
    for (path, _, start), fragments in _group_by_split(batches):
        chunks = _iter_chunks(fragments, splits[path, start], syntax)
        while batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch)], pa.schema(column_types)
            )


def _iter_chunks(
    fragments: Iterator[bytes], split: _Split, syntax: Syntax
) -> Iterator[tuple]:
    """Yield complete records in chunks, and partial records at split boundaries as pieces."""
    chunk_no, starts_file, buffer = (
        split.first_chunk + 1,
        split.starts_file,
        bytearray(),
    )

    def add_prefix(text: bytes) -> bytes:
        return bytes(text) if starts_file else split.opening + text

    for index, (text, is_complete, ends_file) in enumerate(
        _iter_records(fragments, split, syntax)
    ):
        suffix = syntax.closing if is_complete and not ends_file else b""
        if text is None:
            yield chunk_no, None, starts_file, None
            return
        if index == 0 and split.state != _BETWEEN_RECORDS:
            yield None, split.first_chunk, False, text + suffix
            continue
        if is_complete:
            buffer += text
        if buffer and (len(buffer) >= CHUNK_BYTES or ends_file or not is_complete):
            yield chunk_no, None, starts_file, add_prefix(buffer) + (
                b"" if ends_file else syntax.closing
            )
            chunk_no, starts_file, buffer = chunk_no + 1, False, bytearray()
        if not is_complete:
            yield chunk_no, chunk_no, starts_file, add_prefix(text)
    if buffer:
        yield chunk_no, None, starts_file, add_prefix(buffer) + syntax.closing


def _iter_records(
    fragments: Iterator[bytes], split: _Split, syntax: Syntax
) -> Iterator[tuple[bytes | None, bool, bool]]:
    """Yield each record's text, whether it ends in this split, and whether it ends the file.

    The text is None if the record exceeds ``MAX_RECORD_BYTES``, e.g. after an unclosed quote.
    """
    state, buffer = split.state, bytearray()
    for count, fragment in enumerate(fragments, 1):
        state = syntax.step(state, fragment)
        ends_file = count == split.fragments and split.file_end is not None
        buffer += fragment + (split.file_end if ends_file else syntax.separator)
        if len(buffer) > MAX_RECORD_BYTES:
            yield None, True, True
        if ends_file or state == _BETWEEN_RECORDS:
            yield bytes(buffer), True, ends_file
            buffer.clear()
    if buffer:
        yield bytes(buffer), False, False
