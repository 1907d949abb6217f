"""Helpers for running vectorised Python over Arrow data in Spark tasks with bounded memory."""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import playtide.llm
from playtide.llm.arrays import lengths_to_bounds, run_bounds

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20

Columns = Sequence[Any]

# Pickle this package by value so executors don't need the library installed. As a result, code that
# runs in a task must not use playtide modules outside this package.
cloudpickle.register_pickle_by_value(playtide.llm)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def slice_ranges(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about `limit` bytes or list elements each, without splitting any value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    bounds = run_bounds(
        lengths_to_bounds(sizes.fill_null(0).to_numpy())[:-1] // limit
    ).tolist()
    return map(slice, bounds, bounds[1:])


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` via `mapInArrow` to slices holding about `limit` bytes or list elements of column `by`."""
    output_schema = arrow_schema(schema)

    def mapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_ranges(batch[by], limit):
                yield record_batch(func(batch[row_slice]), output_schema)

    mapper.__name__ = func.__name__
    return df.mapInArrow(mapper, schema)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object with its code. Each Python worker unpickles it once and reuses it across tasks."""
    compressed = zlib.compress(cloudpickle.dumps(value), level=1)
    return spark.sparkContext.broadcast(
        _CallOnUnpickle(cloudpickle.loads, _CallOnUnpickle(zlib.decompress, compressed))
    )


class _CallOnUnpickle:
    """A wrapper that unpickles to the result of `function(argument)`."""

    def __init__(self, function: Callable, argument: Any):
        self.function, self.argument = function, argument

    def __reduce__(self):
        return self.function, (self.argument,)
