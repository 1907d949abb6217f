"""Helper for Spark array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`, like a let binding.

    Spark re-evaluates a column expression referenced in a lambda for every array element, which
    would take quadratic time on a long text.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
