"""Join group aggregates back to their rows, with handling for heavily skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.runtime import (
    fits_broadcast,
    materialize_with_metric,
    get_shuffle_partitions,
)

# A key is salted once its row count exceeds this fraction of an average task's rows.
HOT_KEY_TASK_FRACTION = 0.25


def filter_duplicate_groups(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return the rows whose key occurs more than once, with `group_size` and the given group aggregates.

    Groups are partially aggregated before the shuffle, and hot keys are salted for the join back. The
    input is read twice, so materialize it first if it is expensive to compute.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = (
        df.groupBy(key)
        .agg(F.count("*").alias("group_size"), *agg_exprs)
        .filter("group_size > 1")
    )
    groups, num_rows = materialize_with_metric(
        groups, F.coalesce(F.sum("group_size"), F.lit(0))
    )
    if fits_broadcast(groups):
        return df.join(F.broadcast(groups), key)

    # At most (shuffle partitions / HOT_KEY_TASK_FRACTION) groups can exceed this size, which bounds the broadcast.
    hot_key_threshold = max(
        HOT_KEY_TASK_FRACTION * num_rows / get_shuffle_partitions(df.sparkSession), 16.0
    )
    num_salts = F.ceil(F.col("group_size") / hot_key_threshold)
    hot_keys = groups.filter(F.col("group_size") > hot_key_threshold).select(
        key, num_salts.alias("_salts")
    )
    salt = F.pmod(F.xxhash64(*df.columns), F.coalesce("_salts", F.lit(1)))
    salted = df.join(F.broadcast(hot_keys), key, "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated_groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_groups, [key, "_salt"]).drop("_salt")
