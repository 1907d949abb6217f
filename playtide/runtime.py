"""Spark session setup and helpers for size estimates, scratch storage and temporary configuration."""

from __future__ import annotations

import re
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from playtide.folders import Folder, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings improve performance and output readability without affecting results.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch runs more distinct plans than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With isolation enabled, every stream compiles its own classes and starts its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression triples the number of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULTS_LOCK = threading.Lock()
_default_ref_counts: Counter[tuple[str, str]] = Counter()
_open_stages: ContextVar[ExitStack | None] = ContextVar("open_stages", default=None)
_deferred_maintenance: ContextVar[list[Callable[[], None]] | None] = ContextVar(
    "chores", default=None
)


def create_session(app_name: str) -> SparkSession:
    """Get or create the session for a CLI run. Master, memory and shuffle partitions come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    changed = [name for name in settings if previous[name] != settings[name]]
    for name in changed:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in changed:
            if previous[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous[name])


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for settings that are not explicitly set on the session.

    Threads share a session, so each default is reference-counted and unset when the last block using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _DEFAULTS_LOCK:
        acquired = [
            key
            for key in defaults
            if _default_ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired:
            if not _default_ref_counts[session_id, key]:
                spark.conf.set(key, defaults[key])
            _default_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in acquired:
                _default_ref_counts[session_id, key] -= 1
                if not _default_ref_counts[session_id, key]:
                    del _default_ref_counts[session_id, key]
                    spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files after each action in the block instead of waiting for garbage collection."""
    return session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def create_work_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a new scratch folder under `spark.checkpoint.dir`, accessible to all executors."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not runs_locally(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playtide-"))
        root = spark.sparkContext.getCheckpointDir()
    return Folder(spark, root).new_child(purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_work_folder(spark, "stage")
    if (cleanup_stack := _open_stages.get()) is not None:
        cleanup_stack.enter_context(folder)
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def transient_stages() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running streams don't accumulate staging files."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_open_stages.reset, _open_stages.set(cleanup_stack))
        yield


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and return it with an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, wait for all to finish, and raise the first error, if any.

    A micro-batch spends most of its time waiting between small stages, so this greatly reduces its latency.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def postponing_chores() -> Iterator[list[Callable[[], None]]]:
    """Defer maintenance during latency-sensitive work, collecting the tasks for the caller to run afterwards."""
    token = _deferred_maintenance.set(deferred_tasks := [])
    try:
        yield deferred_tasks
    finally:
        _deferred_maintenance.reset(token)


def run_or_defer_maintenance(task: Callable[[], None]) -> None:
    """Run a maintenance task immediately, or queue it if maintenance is being deferred."""
    if (deferred_tasks := _deferred_maintenance.get()) is None:
        task()
    else:
        deferred_tasks.append(task)


def collect_scalars(rows: DataFrame, *aggregates: Column) -> tuple:
    """Collect global aggregates as a tuple of Python values. Timestamps are timezone-aware."""
    aliased = [
        aggregate.alias(f"value_{index}") for index, aggregate in enumerate(aggregates)
    ]
    return tuple(column[0].as_py() for column in rows.agg(*aliased).toArrow().columns)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file or cache size if known, otherwise a very large value."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame, growth_factor: int = 1) -> bool:
    """Whether `growth` times the rows' size is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) * growth_factor <= threshold


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split, to parallelize expensive work such as JSON parsing.

    Larger inputs already have a split for every core and aren't shuffled.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    return (
        rows.repartition(cores)
        if estimated_bytes(rows) < cores * min_split_bytes // 2
        else rows
    )
