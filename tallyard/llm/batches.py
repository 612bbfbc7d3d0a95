"""Helpers for processing Arrow batches in chunks that fit in the CPU cache."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def values(column: pa.Array) -> Iterator:
    """Lazily convert an Arrow column to Python values."""
    return (value.as_py() for value in column)


def listed(column: pa.Array | pa.ChunkedArray) -> list:
    """Bulk-convert a numeric or binary column to a Python list. The column must have no nulls."""
    return column.to_numpy(zero_copy_only=False).tolist()


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def pack_records(
    records: np.ndarray, key_col: str, target_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialize ``records`` into one row per target ID, as bytes that Spark need not decode."""
    order, unique_ids, bounds = _group_by_target(target_ids)
    return pa.record_batch(
        [unique_ids, to_binary_array(records.take(order), bounds)], [key_col, "records"]
    )


def unpack_records(packed_table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize the rows produced by ``pack_records`` into a single array."""
    return np.frombuffer(
        bytearray().join(row.as_buffer() for row in packed_table["records"]), dtype
    )


def pack_columns(
    columns: dict[str, np.ndarray],
    row_indices: np.ndarray,
    key_col: str,
    target_ids: np.ndarray,
) -> pa.RecordBatch:
    """Like ``pack_records`` for selected rows of integer columns, each downcast to save space."""
    order, unique_ids, bounds = _group_by_target(target_ids.take(row_indices))
    order = row_indices.take(order)
    arrays = {key_col: unique_ids, "size": np.diff(bounds).astype(np.int32)}
    for field, column in columns.items():
        dtype = np.min_scalar_type(
            min(int(column.min(initial=0)), ~int(column.max(initial=0)))
        )
        arrays[f"{field}_bytes"] = to_binary_array(
            column.astype(dtype, copy=False).take(order), bounds
        )
    return pa.record_batch(arrays)


def packed_schema(key_col: str, fields: Iterable[str]) -> str:
    """Return the DDL schema of the rows produced by ``pack_columns``."""
    return ", ".join(
        [f"{key_col} int", "size int", *(f"{field}_bytes binary" for field in fields)]
    )


def unpack_columns(
    packed_table: pa.Table, dtypes: dict[str, str]
) -> dict[str, np.ndarray]:
    """Deserialize the rows produced by ``pack_columns`` into one array per column."""
    sizes, columns = listed(packed_table["size"]), {}
    for field, dtype in dtypes.items():
        rows = zip(listed(packed_table[f"{field}_bytes"]), sizes)
        chunks = [np.frombuffer(data, f"i{len(data) // size}") for data, size in rows]
        columns[field] = np.concatenate(chunks or [[]], dtype=dtype, casting="unsafe")
    return columns


def to_binary_array(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return one binary value per slice of ``records`` between consecutive ``bounds``."""
    offsets = pa.array(bounds * records.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _group_by_target(target_ids: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the sort indices, distinct IDs and group boundaries in the sorted ``target_ids``."""
    target_ids = target_ids.astype(np.min_scalar_type(target_ids.max(initial=0)))
    order = np.argsort(target_ids, kind="stable")
    target_ids = target_ids.take(order)
    starts = np.flatnonzero(np.diff(target_ids, prepend=~target_ids[:1]) != 0)
    return (
        order,
        pa.array(target_ids[starts].astype(np.int32)),
        np.append(starts, len(order)),
    )
