"""Size-bounded Arrow batch processing and array utilities shared by the operators."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Input bytes that a task processes at a time. Temporary arrays use tens of times as much memory.
SLICE_BYTES = 1 << 21

ColumnBatch = dict[str, Sequence]


def map_bounded_batches(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``transform`` to batches of about :data:`SLICE_BYTES`, measured on the column ``by``.

    ``by`` is a string or binary column, or an integer column of row sizes. Columns in ``schema``
    that the transform does not return are passed through from the input.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_col = batch[by]
            sizes = (
                size_col
                if pa.types.is_integer(size_col.type)
                else pc.binary_length(size_col)
            )
            for start, end in iter_batch_ranges(sizes.to_numpy(), SLICE_BYTES):
                chunk = batch.slice(start, end - start)
                columns = dict(zip(chunk.column_names, chunk.columns)) | transform(
                    chunk
                )
                yield pa.record_batch(
                    [columns[name] for name in arrow_schema.names], arrow_schema
                )

    return rows.mapInArrow(process_partition, output_schema)


def iter_batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into index ranges that each total under ``limit``, excluding the last item."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and every value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_list_array(values: Sequence, lengths: Sequence[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Split ``values`` into consecutive slices of the given lengths, one binary value per slice."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets in that buffer."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
