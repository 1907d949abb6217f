"""Mergeable sketches of bounded size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8% in at most 16 KB, and far less space for small audiences.
USER_SKETCH_LG_K = 14


def user_sketch() -> Column:
    """Aggregate the distinct `user_id` values into a HyperLogLog sketch."""
    return F.hll_sketch_agg("user_id", USER_SKETCH_LG_K)
