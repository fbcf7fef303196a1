"""Helpers for applying NumPy and Arrow kernels to a column in bounded-size slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], Sequence[Any]]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length numeric rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> RaggedArray:
        return cls.of_lengths(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def of_pairs(
        cls, row_ids: np.ndarray, values: np.ndarray, num_rows: int
    ) -> RaggedArray:
        """Group values by row ID, sorted and deduplicated. Values must be non-negative."""
        radix = int(values.max(initial=0)) + 1
        row_ids, values = np.divmod(distinct(row_ids * radix + values), radix)
        return cls.of_lengths(values, np.bincount(row_ids, minlength=num_rows))

    @classmethod
    def counting(cls, lengths: np.ndarray) -> RaggedArray:
        """Build an array whose row ``i`` is ``np.arange(lengths[i])``."""
        row_starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        return cls.of_lengths(np.arange(len(row_starts)) - row_starts, lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices for the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self, kind: str) -> pa.Array:
        """Serialize each row as the raw bytes of a NumPy array with dtype ``kind``."""
        values = np.ascontiguousarray(self.values, kind)
        buffers = [None, *map(pa.py_buffer, (self.offsets * values.itemsize, values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, but always sort-based, which is several times faster for integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def sanitized_text(name: str = "text") -> Column:
    """Sanitize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def slice_bounds(values: pa.Array) -> list[tuple[int, int]]:
    """Return the bounds of slices of about ``SLICE_SIZE`` bytes or items. No value is split."""
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values)
    elif values.type in (pa.string(), pa.large_string()):
        sizes = pc.binary_length(values)
    else:
        sizes = pa.repeat(1, len(values))
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_SIZE
    return list(
        pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
        )
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a limit.

    Spark defaults to 64 MB, and each core holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_SIZE)


def with_arrow_columns(
    df: DataFrame, source: Column, schema: str, kernel: Kernel
) -> DataFrame:
    """Add the columns of ``schema``, replacing existing columns with the same names.

    The kernel is called on each slice of ``source`` and returns one array or list per output
    column. All other columns stay in the JVM.
    """
    set_default_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in slice_bounds(batch):
                columns = zip(kernel(batch[start:end]), fields, strict=True)
                arrays = [_as_arrow(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in a generator so the optimizer can't copy it into a filter and run it twice.
    expanded = inline(array(arrow_udf(apply_kernel, output_schema)(source)))
    temp_names = [
        unique_column_name(df, f"added_{name}") for name in output_schema.names
    ]
    result_df = df.select("*", expanded.alias(*temp_names)).drop(*output_schema.names)
    return result_df.withColumnsRenamed(dict(zip(temp_names, output_schema.names)))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def _as_arrow(column: Any, kind: pa.DataType) -> pa.Array:
    if isinstance(column, RaggedArray):
        column = column.to_arrow()
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
