import math
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtide.functions.clock import (
    HOUR,
    minute_text,
    parse_instant,
    period_start,
    utc_date,
    utc_text,
)
from playtide.operators.enrich import enrich, with_metrics
from playtide.operators.joins import lookup_join, semi_join_on_keys
from playtide.runtime import materialize
from playtide.schemas import EVENT_SCHEMA
from playtide.sources.topics import FolderTopic
from tests.support import (
    START,
    assert_same_rows,
    make_catalog_df,
    event,
    make_events_df,
    make_df,
    collect_tuples,
)

INTS = st.integers(-(2**31), 2**31 - 1)
FEW_EXAMPLES = settings(max_examples=8, deadline=None, database=None)


def test_engagement_metrics_match_known_values(spark):
    cases = [
        (1, 7000, 7.0, 0.02),
        (2, 15_000, 15.0, 0.13),
        (2, -15_000, -15.0, -0.13),
        (1, 4500, 4.5, 0.02),
        (2, 180_000, 180.0, 1.5),
        (1, 0, 0.0, 0.0),
        (1, None, None, None),
        (3, 7000, 7.0, None),
        (4, 7000, 7.0, None),
        (99, 7000, 7.0, None),
    ]
    events = make_events_df(
        spark,
        [
            event(n, content_id, duration_ms=ms)
            for n, (content_id, ms, *_) in enumerate(cases)
        ],
    )
    enriched = enrich(events, make_catalog_df(spark))
    assert_same_rows(
        enriched.select(
            "content_id", "duration_ms", "engagement_seconds", "engagement_pct"
        ),
        cases,
    )


def test_reenrichment_uses_updated_catalog(spark):
    enriched = enrich(make_events_df(spark, [event(1)]), make_catalog_df(spark))
    refreshed = enrich(enriched, make_catalog_df(spark, [(1, "clip", 14)]))
    assert collect_tuples(refreshed, "content_type", "engagement_pct") == [
        ("clip", 0.5)
    ]


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(INTS, INTS.filter(bool) | st.sampled_from([-200, -1, 1, 8, 200])),
        min_size=50,
    )
)
def test_engagement_pct_rounds_exact_ratio_half_away_from_zero(spark, pairs):
    def compute_expected_pct(duration_ms, length_seconds):
        hundredths = Fraction(duration_ms, 10 * length_seconds)
        return (
            math.floor(abs(hundredths) + Fraction(1, 2))
            * (1 if hundredths > 0 else -1)
            / 100
        )

    df = with_metrics(make_df(spark, pairs, "duration_ms int, length_seconds int"))
    assert collect_tuples(df, "engagement_pct") == [
        (compute_expected_pct(*pair),) for pair in pairs
    ]


@FEW_EXAMPLES
@given(
    st.lists(st.datetimes(datetime(1000, 1, 1), timezones=st.just(UTC)), min_size=20)
)
def test_datetime_functions_use_utc(spark, timestamps):
    df = make_df(spark, zip(timestamps), "t timestamp").select(
        utc_date("t"), period_start("t", HOUR), minute_text("t"), utc_text("t")
    )
    assert collect_tuples(df) == [
        (
            t.date(),
            t.replace(minute=0, second=0, microsecond=0),
            f"{t:%Y%m%d%H%M}",
            f"{t:%Y-%m-%d %H:%M:%S.%f}",
        )
        for t in timestamps
    ]


def test_iso_timestamp_without_timezone_defaults_to_utc():
    assert (
        parse_instant("2026-01-08T09:00:00")
        == parse_instant("2026-01-08T12:00:00+03:00")
        == START
    )


@pytest.mark.parametrize(
    ("limit", "fact_rows", "strategy"),
    [
        ("10MB", 30_000, "BroadcastHashJoin"),
        ("20KB", 30, "LeftSemi"),
        ("-1", 30_000, "_salt"),
    ],
)
def test_all_lookup_strategies_match_left_join(spark, limit, fact_rows, strategy):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    join_key = F.when(F.col("id") % 3 == 0, 4).when(F.col("id") % 10 != 1, F.col("id"))
    facts = materialize(session.range(fact_rows).withColumn("key", join_key))
    dimension = materialize(
        session.range(0, 40_000, 2).select(
            F.col("id").alias("key"), F.hash("id").alias("value")
        )
    )

    joined = lookup_join(facts, dimension, "key")
    assert strategy in joined._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(joined, facts.join(dimension, "key", "left"))


def test_shuffle_lookup_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts = session.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 4).otherwise(F.col("id"))
    )
    joined = lookup_join(
        facts,
        session.range(9000).select(F.col("id").alias("key"), F.lit(1).alias("value")),
        "key",
    )
    key_partitions = joined.select("key", F.spark_partition_id().alias("task"))
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_tuples(key_partitions)
                if key == 4
            }
        )
        >= 4
    )


@pytest.mark.parametrize("kind", ["bigint", "timestamp"])
def test_semi_join_on_large_table_pushes_down_key_range(spark, kind):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # As epoch seconds, these keys extend well outside the year range 1-9999.
    stored = materialize(
        session.range(-9, 10).select(
            (F.col("id") * 10**11).cast(kind).alias("key"), "id"
        )
    )
    matched = semi_join_on_keys(stored, stored.filter("id IN (-4, 3)").select("key"))
    assert_same_rows(matched.select("id"), [(-4,), (3,)])
    assert (
        "GreaterThanOrEqual(key,"
        in matched._jdf.queryExecution().executedPlan().toString()
    )
    assert semi_join_on_keys(stored, stored.filter("id > 99").select("key")).isEmpty()


def test_semi_join_skips_data_between_distant_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.range(20_000, numPartitions=20).write.parquet(str(tmp_path / "stored"))
    keys = make_df(session, [(3,), (19_990,)], "id bigint")
    matched = semi_join_on_keys(session.read.parquet(str(tmp_path / "stored")), keys)
    assert sorted(matched.collect()) == [(3,), (19_990,)]
    scan = matched._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2_000


def test_semi_join_uses_single_range_filter_for_dense_keys(without_broadcasts):
    stored = materialize(without_broadcasts.range(-1000, 1000))
    matched = semi_join_on_keys(stored, without_broadcasts.range(-500, 500, 3))
    assert matched._jdf.queryExecution().analyzed().toString().count(" >= ") == 1
    assert_same_rows(matched, list(zip(range(-500, 500, 3))))


def test_enrich_supports_streaming_dataframes(spark, folder):
    topic = FolderTopic(folder / "topic", EVENT_SCHEMA)
    topic.publish(make_events_df(spark, [event(1, 1), event(2, 99)]))
    writer = enrich(
        topic.stream(folder / "progress"), make_catalog_df(spark)
    ).writeStream.trigger(availableNow=True)
    writer.start(
        (folder / "out").path, "parquet", checkpointLocation=(folder / "progress").path
    ).awaitTermination()
    stored = spark.read.parquet((folder / "out").path)
    assert_same_rows(
        stored.select("event_id", "engagement_pct"), [(1, 0.02), (2, None)]
    )
