"""Memoization of column expressions to avoid rebuilding them for every micro-batch."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import Column

P = ParamSpec("P")
Built = TypeVar("Built")


def built_once(builder: Callable[P, Built]) -> Callable[P, Built]:
    """Memoize an expression builder, bypassing the cache if any argument is a Column.

    Each operator in an expression takes several JVM calls, which add up to seconds in a job that
    builds the same plan for every batch. Columns are immutable, so they are safe to share.
    """
    cached_builder = lru_cache(maxsize=256)(builder)

    @wraps(builder)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Built:
        has_column_arg = any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (builder if has_column_arg else cached_builder)(*args, **kwargs)

    return wrapper
