"""Helpers for running vectorised code over Arrow text batches, sliced to bound each task's memory use."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from peerlift.llm.columns import columns_except, whole_text

SLICE_SIZE = 1 << 20


class _PickleByValue:
    """Wrapper that cloudpickles a value along with its class definition, and unpickles as the value itself."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker unpickles it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def slices(values: pa.Array) -> Iterator[slice]:
    """Split a text or list array into slices of about ``SLICE_SIZE`` bytes or elements, never splitting a value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // SLICE_SIZE
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def with_batch_columns(
    rows: DataFrame, schema: str, batch_fn: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to slices of ``inputs`` (the text column by default).

    Only the input columns are sent to Python, and each slice's result is streamed back as soon as it is ready.
    The result is expanded with the ``inline`` generator, which stops the optimizer from duplicating the UDF call
    in downstream filters.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def to_struct_array(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices(columns[0]):
                yield to_struct_array(
                    batch_fn(*(column[row_slice] for column in columns))
                )
        pa.default_memory_pool().release_unused()

    udf_result = arrow_udf(process_batches, result_type)(*(inputs or [whole_text()]))
    return rows.select(
        *columns_except(rows, result_type.names), inline(array(udf_result))
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit accumulator. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array with one value per segment, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and each value's offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
