"""Test the physical plan properties that affect performance on a large cluster."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from playtide.plans import all_plans

PLANS = all_plans()


@pytest.fixture
def physical_plans(spark, awkward_dir, monkeypatch):
    """Provide a function that runs a plan and returns the physical plan text of each write, then of its result."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())

    def write_spy(writer, *args):
        capture_plan(writer._df)
        original_write(writer, *args)

    def run_plan(name):
        capture_plan(PLANS[name](session, awkward_dir))
        return "\n".join(captured_plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return run_plan


@pytest.mark.parametrize("name", ["backfill_time_range", "leaderboard_upsert_scores"])
def test_time_filters_are_pushed_down_and_raw_payload_is_pruned(physical_plans, name):
    plans = physical_plans(name)
    assert "GreaterThanOrEqual(event_ts," in plans and "LessThan(event_ts," in plans
    assert "raw_payload" not in plans


@pytest.mark.parametrize(
    "name",
    ["dedup_first_arrival", "quarantine_bad_messages", "payload_referrer_report"],
)
def test_json_is_parsed_once_without_python_udfs(physical_plans, name):
    plans = physical_plans(name)
    assert plans.count("from_json(") == 1
    assert "EvalPython" not in plans


def test_rank_limit_is_applied_before_shuffle(physical_plans):
    assert "row_number(), 11, Partial" in physical_plans("leaderboard_tenure")


def test_recent_events_query_avoids_global_sort(physical_plans):
    plans = physical_plans("recent_enriched_events")
    assert "TakeOrderedAndProject" in plans and "rangepartitioning" not in plans


@pytest.mark.parametrize(
    "name", ["ordered_replay_export", "content_flow_rank", "lookup_latest_events"]
)
def test_plans_avoid_single_partition_stages_and_cartesian_or_nested_loop_joins(
    physical_plans, name
):
    plans = physical_plans(name)
    assert not any(
        pattern in plans
        for pattern in ("SinglePartition", "CartesianProduct", "NestedLoopJoin")
    )


def test_export_scans_source_once_and_shuffles_events_twice(physical_plans):
    plan_lines = physical_plans("ordered_replay_export").splitlines()
    assert (
        sum("FileScan" in line and "engagement_events" in line for line in plan_lines)
        == 1
    )
    count_shuffle_patterns = ("hashpartitioning(content_id", "hashpartitioning(file#")
    shuffles = [line for line in plan_lines if "Exchange" in line]
    assert (
        len(shuffles) == 4
        and sum(
            not any(pattern in line for pattern in count_shuffle_patterns)
            for line in shuffles
        )
        == 2
    )
