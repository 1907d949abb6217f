"""Support for running external system clients inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import playtide.sinks

BatchMapper = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_in_arrow(df: DataFrame, mapper: BatchMapper, schema: str) -> DataFrame:
    """Apply `mapInArrow`, pickling `playtide.sinks` by value so executors don't need it installed.

    Client classes are serialized in full, so their methods must not depend on the rest of this library.
    """
    cloudpickle.register_pickle_by_value(playtide.sinks)
    return df.mapInArrow(mapper, schema)
