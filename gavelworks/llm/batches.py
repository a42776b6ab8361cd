"""Helpers for Arrow UDFs that process batches in bounded-size slices."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_SIZE = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Split a string or list array into slices of about ``size`` bytes or elements.

    Individual values are never split. Structs are sized by their first field.
    """
    sizing_values = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(sizing_values.type)
        else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(sizing_values).fill_null(0).to_numpy(), dtype=np.int64
    )
    bounds = [0, *(np.flatnonzero(np.diff(end_offsets // size)) + 1), len(values)]
    return (values[start:end] for start, end in zip(bounds, bounds[1:]) if end > start)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array | list], return_ddl: str, size: int = SLICE_SIZE
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on each slice, expecting one value per row.

    Sets a small Arrow batch size on the session unless one is already configured. Both the JVM
    and Python retain off-heap buffers of several times that size.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slices(batch, size):
                result = func(batch_slice)
                yield (
                    pa.array(result, arrow_type) if isinstance(result, list) else result
                )
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)


def readable(text: Column | str) -> Column:
    """Sanitise a text column: convert nulls to empty strings and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names.

    The struct is expanded by a generator, so a later filter cannot make Spark evaluate it twice.
    """
    field_names = df.select(struct).schema[0].dataType.names
    other_cols = [
        "`{}`".format(name.replace("`", "``")) for name in df.drop(*field_names).columns
    ]
    return df.select(*other_cols, F.inline(F.array(struct)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert numeric lists without nulls to matrix rows, zero-padding the shorter lists."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
