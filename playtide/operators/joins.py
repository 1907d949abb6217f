"""Join strategies that handle data skew from hot keys."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.runtime import fits_broadcast, collect_scalars, get_shuffle_partitions

# Keys with at least this fraction of the rows are salted, so there are at most 1 / fraction hot keys.
HOT_KEY_FRACTION = 0.002

# Approximate maximum number of buckets in a lookup's key range. Empty buckets are skipped in the scan.
KEY_RANGE_BUCKETS = 64

# A hash table of IDs can be up to about this many times larger than the optimizer's size estimate.
ID_SIZE_INFLATION_FACTOR = 128

# A hash table of this many narrow rows takes about 50 MB, and several times that while being built.
MAX_BROADCAST_ROWS = 2**19


def hint_shuffle_unless_small(ids: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to stored IDs unless they are small enough to broadcast safely.

    The optimizer estimates column sizes from their share of a table's declared row width. If the other columns
    are empty or compress well, it can estimate many millions of IDs at a few megabytes and broadcast them
    through the driver.
    """
    return ids if fits_broadcast(ids, ID_SIZE_INFLATION_FACTOR) else ids.hint("merge")


def lookup_join(
    facts: DataFrame, dimension: DataFrame, join_key: str, count_rows: bool = False
) -> DataFrame:
    """Left-join facts to a dimension that has at most one row per join key.

    A dimension within the session's broadcast threshold is broadcast. For a small batch, a larger dimension
    is first filtered to the batch's keys, so the broadcast has no more rows than the batch. When both sides are
    large they are shuffled, and hot keys are salted across all tasks. Salting requires an extra scan of the
    facts and hashes all their columns, so select the required columns first and materialize expensive facts.

    Files within the threshold can hold millions of rows. With `count_rows`, a dimension with more than
    `MAX_BROADCAST_ROWS` rows is treated as large regardless of compression. Use it when counting is cheap.
    """
    is_underestimated = count_rows and _is_size_underestimated(dimension)
    full_dimension = dimension.hint("merge") if is_underestimated else dimension
    if facts.isStreaming:
        return facts.join(full_dimension, join_key, "left")
    if not is_underestimated and fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_key, "left")
    if fits_broadcast(facts):
        filtered_dimension = dimension.join(
            F.broadcast(facts.select(join_key).distinct()), join_key, "left_semi"
        )
        return facts.join(F.broadcast(filtered_dimension), join_key, "left")
    return _salted_join(facts, full_dimension, join_key, "left")


def _is_size_underestimated(df: DataFrame) -> bool:
    """Return whether the optimizer would broadcast over `MAX_BROADCAST_ROWS` rows. Tiny inputs skip the count."""
    return (
        fits_broadcast(df)
        and not fits_broadcast(df, ID_SIZE_INFLATION_FACTOR)
        and df.count() > MAX_BROADCAST_ROWS
    )


def skew_join(facts: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Inner-join skewed facts to a dimension that has a few rows per join key.

    The dimension is broadcast if it fits the session's threshold. Otherwise hot keys are salted, as in `lookup_join`.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_key)
    return _salted_join(facts, dimension, join_key, "inner")


def _salted_join(
    facts: DataFrame, dimension: DataFrame, join_key: str, how: str
) -> DataFrame:
    num_salts = get_shuffle_partitions(facts.sparkSession)
    is_hot_key = F.col(join_key).isin(
        facts.stat.freqItems([join_key], HOT_KEY_FRACTION).first()[0]
    )
    # The salt is deterministic, so a recomputed task sends each row to the same partition.
    salt = F.when(
        is_hot_key, F.pmod(F.hash(*facts.columns), F.lit(num_salts))
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(dimension.withColumn("_salt", all_salts), [join_key, "_salt"], how)
        .drop("_salt")
    )


def semi_join_on_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the stored rows that match a row of `keys` on all of its columns.

    For a large table, range predicates on the first key column are pushed down to the scan. IDs and
    timestamps increase with arrival, so min/max statistics let the scan skip files and pages that precede
    a batch or lie between it and a late-arriving record.

    Only small key sets are broadcast: as with stored IDs, the optimizer underestimates the size of keys
    projected from a wide batch.
    """
    if not fits_broadcast(stored):
        stored = stored.filter(_key_range_predicate(keys))
    lookup_keys = (
        keys
        if fits_broadcast(keys, ID_SIZE_INFLATION_FACTOR)
        else keys.distinct().hint("merge")
    )
    return stored.join(lookup_keys, keys.columns, "left_semi").select(*stored.columns)


def _key_range_predicate(keys: DataFrame) -> Column:
    leading_key, dtype = keys.dtypes[0]
    # Client timestamps can fall outside Python's datetime range, so collect them as epoch microseconds.
    to_number, from_number = (
        (F.unix_micros, F.timestamp_micros) if dtype == "timestamp" else (F.col, F.lit)
    )
    numeric_key = to_number(leading_key)
    min_key, max_key = collect_scalars(keys, F.min(numeric_key), F.max(numeric_key))
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(
        numeric_key, ((max_key - min_key) // KEY_RANGE_BUCKETS).bit_length()
    )
    bucket_bounds = (
        keys.filter(numeric_key.isNotNull())
        .groupBy(bucket)
        .agg(F.min(numeric_key), F.max(numeric_key))
        .collect()
    )
    # Merge adjacent buckets, since every scanned row is evaluated against each range.
    key_ranges = {}
    for index, lower, upper in sorted(bucket_bounds):
        key_ranges[index] = key_ranges.pop(index - 1, (lower,))[0], upper
    bounds = (
        [from_number(F.lit(bound).cast("bigint")) for bound in key_range]
        for key_range in key_ranges.values()
    )
    predicates = (F.col(leading_key).between(lower, upper) for lower, upper in bounds)
    return reduce(operator.or_, predicates)
