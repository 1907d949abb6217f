from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playtide.functions.arithmetic import sum_columns
from playtide.runtime import (
    materialize,
    session_defaults,
    run_concurrently,
    transient_stages,
    create_work_folder,
)
from playtide.storage import table as table_module
from playtide.storage.keyed import KeyedTable
from playtide.storage.table import Batch, ConcurrentRewriteError, Table
from tests.support import assert_same_rows, at, make_df, collect_tuples

PAIRS_SCHEMA = "key bigint, value bigint"


def make_pairs_df(spark, *rows):
    return make_df(spark, rows, PAIRS_SCHEMA)


def test_new_table_is_empty(folder):
    assert Table(folder, PAIRS_SCHEMA).read().collect() == []


def test_batch_append_is_idempotent_across_restarts(spark, folder):
    assert (
        Table(folder, PAIRS_SCHEMA).append(make_pairs_df(spark, (1, 1)), Batch("a", 0))
        == 1
    )
    reopened = Table(folder, PAIRS_SCHEMA)
    assert reopened.append(make_pairs_df(spark, (1, 1)), Batch("a", 0)) == 0
    assert reopened.append(make_pairs_df(spark, (2, 2)), Batch("b", 0)) == 1
    assert_same_rows(reopened.read(), [(1, 1), (2, 2)])


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(folder, PAIRS_SCHEMA)
    table.append(make_pairs_df(spark, (1, 1)))
    failing_df = spark.range(100).select(
        F.col("id").alias("key"), F.assert_true(F.col("id") < 99).alias("value")
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df, Batch("a", 0))
    assert collect_tuples(table.read()) == [(1, 1)]
    assert not table.has(Batch("a", 0))


def test_reader_keeps_snapshot_when_table_is_replaced(spark, folder):
    table = Table(folder, PAIRS_SCHEMA)
    table.append(make_pairs_df(spark, (1, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.lit(2)))
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [(1, 1)],
        [(1, 2)],
    )


def test_concurrent_appends_are_all_committed(spark, folder):
    def make_append_task(key):
        return lambda: Table(folder, PAIRS_SCHEMA).append(
            make_pairs_df(spark, (key, 0)), Batch(f"writer {key}", 0)
        )

    run_concurrently(spark, *map(make_append_task, range(12)))
    assert_same_rows(
        Table(folder, PAIRS_SCHEMA).read(), [(key, 0) for key in range(12)]
    )


def test_rewrite_preserves_concurrent_appends_and_fails_on_conflicting_rewrite(
    spark, folder
):
    table = Table(folder, PAIRS_SCHEMA)
    table.append(make_pairs_df(spark, (1, 1)))
    original_parts = table.parts()
    table.append(make_pairs_df(spark, (2, 2)))
    table.write(make_pairs_df(spark, (1, 10)), replacing=original_parts)
    with pytest.raises(ConcurrentRewriteError):
        table.write(make_pairs_df(spark, (1, 20)), replacing=original_parts)
    assert_same_rows(table.read(), [(1, 10), (2, 2)])


def test_small_merges_are_compacted_into_few_parts(spark, folder):
    totals = KeyedTable(
        folder, PAIRS_SCHEMA, lambda df: df.groupBy("key").agg(*sum_columns("value"))
    )
    for batch_id in range(20):
        totals.merge(make_pairs_df(spark, (batch_id % 2, 1)), Batch("a", batch_id))
    assert len(totals.parts()) < 2 * table_module.PARTS_PER_MERGE
    assert_same_rows(totals.read(), [(0, 10), (1, 10)])
    assert collect_tuples(
        totals.lookup(make_df(spark, [(1,), (1,), (5,)], "key bigint"))
    ) == [(1, 10)]
    totals.compact()
    assert_same_rows(totals.scan(totals.parts()), [(0, 10), (1, 10)])


def test_rewrite_of_reserved_parts_does_not_conflict_with_auto_compaction(
    spark, folder
):
    stream_writer = Table(folder, PAIRS_SCHEMA)
    maintenance_writer = Table(folder, PAIRS_SCHEMA)
    stream_writer.append(make_pairs_df(spark, (0, 0)))
    reserved_parts = maintenance_writer.reserve()
    appended_rows = [(key, 1) for key in range(table_module.PARTS_PER_MERGE)]
    for row in appended_rows:
        stream_writer.append(make_pairs_df(spark, row))
    maintenance_writer.write(make_pairs_df(spark, (0, -1)), replacing=reserved_parts)
    assert len(stream_writer.parts()) == 2
    assert_same_rows(stream_writer.read(), [(0, -1), *appended_rows])


def test_parts_expire_based_on_max_timestamp(spark, folder):
    table = Table(folder, "t timestamp", clock="t")
    table.append(make_df(spark, [(at(),), (at(hours=1),)], "t timestamp"))
    table.append(make_df(spark, [(at(),), (at(hours=2),)], "t timestamp"))
    table.expire(through=at(hours=1))
    assert_same_rows(table.read(), [(at(),), (at(hours=2),)])


def test_writer_deletes_only_its_own_replaced_files(spark, folder, monkeypatch):
    monkeypatch.setattr(table_module, "READER_GRACE_SECONDS", 0)
    Table(folder, PAIRS_SCHEMA).append(make_pairs_df(spark, (0, 0)))
    table = Table(folder, PAIRS_SCHEMA)
    written_parts = table.parts()
    for value in range(3):
        table.replace(make_pairs_df(spark, (1, value)))
        written_parts += table.parts()
    assert [(folder / part.folder).exists() for part in written_parts] == [
        True,
        False,
        False,
        True,
    ]


def test_replaced_files_are_retained_for_readers_until_cleanup(spark, folder, tmp_path):
    table = Table(folder, PAIRS_SCHEMA)
    for value in range(3):
        table.replace(make_pairs_df(spark, (1, value)).coalesce(1))
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    table.free_replaced_files(grace_seconds=0)
    assert len(list(tmp_path.rglob("*.parquet"))) == 1 and collect_tuples(
        table.read()
    ) == [(1, 2)]


def test_session_defaults_apply_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        session_defaults(spark, {"spark.playtide.probe": "on"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get("spark.playtide.probe") == "on"
    assert spark.conf.get("spark.playtide.probe", None) is None


def test_transient_stages_use_shared_work_folder_and_clean_up_on_exit(spark):
    work_root = Path(
        create_work_folder(spark, "probe").path.removeprefix("file:")
    ).parent
    with transient_stages():
        staged_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.is_relative_to(work_root) and staged_file.exists()
    assert not staged_file.exists()
