"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.operators.joins import lookup_join
from playtide.runtime import materialize

SKETCH_ACCURACY = 10_000

# Margin on either side of each percentile, set to several times the sketch's relative error.
_QUANTILE_MARGIN = 4 / SKETCH_ACCURACY


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of an integer column for each group.

    `percentiles` maps output columns to levels (0-100). Nulls are ignored and all-null groups are omitted.

    A quantile sketch first gives lower and upper bounds for each percentile. Clamping to those bounds
    leaves the percentile unchanged but collapses all outside values into two, so only the few distinct
    values within the bounds are shuffled and sorted.
    """
    non_null = df.filter(F.col(value_col).isNotNull()).select(
        group_col, F.col(value_col).cast("bigint").alias("value")
    )
    levels = sorted(set(percentiles.values()))
    quantiles = [
        min(1.0, max(0.0, level / 100 + sign * _QUANTILE_MARGIN))
        for level in levels
        for sign in (-1, 1)
    ]
    bounds = non_null.groupBy(group_col).agg(
        F.percentile_approx("value", quantiles, SKETCH_ACCURACY).alias("edges")
    )

    clamped = [
        F.struct(
            F.lit(level).alias("level"),
            _clamp(F.col("edges")[2 * i], F.col("edges")[2 * i + 1]).alias("value"),
        )
        for i, level in enumerate(levels)
    ]
    with_bounds = lookup_join(non_null, materialize(bounds), group_col)
    by_value = with_bounds.select(group_col, F.inline(F.array(*clamped))).groupBy(
        group_col, "level", "value"
    )

    window = Window.partitionBy(group_col, "level")
    cumulative_count = F.sum("count").over(window.orderBy("value"))
    histogram = by_value.count().withColumn(
        "reached",
        cumulative_count * 100 >= F.sum("count").over(window) * F.col("level"),
    )
    return (
        histogram.filter("reached")
        .groupBy(group_col)
        .agg(
            *(
                F.min(F.when(F.col("level") == level, F.col("value")))
                .cast(df.schema[value_col].dataType)
                .alias(name)
                for name, level in percentiles.items()
            )
        )
    )


def _clamp(lower: Column, upper: Column) -> Column:
    # The sketch stores doubles, so widen the bounds to cover precision loss on very large integers.
    tolerance = F.shiftright(F.greatest(F.abs(lower), F.abs(upper)), 50)
    return F.greatest(
        F.least(F.col("value"), F.try_add(upper, tolerance)),
        F.try_subtract(lower, tolerance),
    )
