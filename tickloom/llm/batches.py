"""Helpers for slicing Arrow batches by size and viewing them as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tickloom.llm.staging import compute_heavy_partition_count
from tickloom.session import ship_package_with_tasks


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit them. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. This is the inverse of :func:`byte_view`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert element sizes to cumulative offsets, starting at 0."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _sizes(values: pa.Array) -> np.ndarray:
    """Return the byte size of each string or numeric list. Structs are measured by their first field."""
    if pa.types.is_struct(values.type):
        return _sizes(values.field(0))
    if pa.types.is_list(values.type):
        return values.value_lengths().fill_null(0).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    return pc.binary_length(values).fill_null(0).to_numpy()


def bounded_slices(
    values: pa.Array, max_bytes: int, row_overhead: int = 16
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``, counting ``row_overhead`` extra bytes per row.

    Values are never split, so an oversized row gets its own slice.
    """
    offsets = sizes_to_offsets(_sizes(values) + row_overhead)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def make_arrow_udf(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    max_bytes: int,
    row_overhead: int = 16,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes its input in :func:`bounded_slices`. ``func_factory`` runs once per task."""
    ship_package_with_tasks()

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield from (
                func(batch[rows])
                for rows in bounded_slices(batch, max_bytes, row_overhead)
            )
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must ensure that each group fits in memory."""
    ship_package_with_tasks()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(pa.Table.from_batches(list(batches)))
        pa.default_memory_pool().release_unused()

    return (
        df.repartition(compute_heavy_partition_count(df), *keys)
        .groupBy(*keys)
        .applyInArrow(apply, schema)
    )
