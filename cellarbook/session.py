"""Spark session setup, shared scratch storage, and materialization to truncate lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellarbook.files import Folder

T = TypeVar("T")

# Keep the last value of a duplicate JSON key instead of failing to parse the whole document.
JSON_PARSER_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Performance settings that do not affect results.
TUNING_CONF = {
    # Split skewed join partitions even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so a skewed partition can be slow even when its byte size is small.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer shuffled hash join to sort-merge join when every partition's runtime size is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Size estimates from compressed files can be ten times too low. Unless the session sets its own threshold,
# broadcast only tiny tables at planning time and let AQE decide the rest from runtime statistics.
BROADCAST_THRESHOLD_CONF = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.autoBroadcastJoinThreshold": "1m",
}

# Additional defaults for sessions created by this library.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike INT96, this encoding has statistics, so date filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reports and streaming triggers repeat the same stages, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

_scratch_roots: dict[str, str] = {}
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("cellarbook").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    allow_duplicate_json_keys(spark)
    return tune_session(spark)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Apply `JSON_PARSER_CONF` if unset. Spark only reads it from the session; no other setting is left changed."""
    _set_missing_conf(spark, JSON_PARSER_CONF)


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply `TUNING_CONF` and `BROADCAST_THRESHOLD_CONF` as `get_session` does, preserving explicit settings."""
    _set_missing_conf(spark, TUNING_CONF)
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        _set_missing_conf(spark, BROADCAST_THRESHOLD_CONF)
    return spark


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` not already set on the session, and unset them on exit."""
    applied_keys = _set_missing_conf(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_missing_conf(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under `spark.checkpoint.dir` whose content lasts until the application ends."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = tempfile.gettempdir()
    if base_dir not in _scratch_roots:
        _scratch_roots[base_dir] = Folder(spark, base_dir).make_temporary("cellarbook")
    return _scratch_roots[base_dir]


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in shared scratch storage and read it back.

    Downstream consumers share a single scan of the source, the data survives executor loss, and
    the planner uses its actual size when deciding whether to broadcast it.
    """
    scratch_dir = Folder(rows.sparkSession, _get_scratch_root(rows.sparkSession))
    subfolder = scratch_dir.make_subfolder("table")
    rows.write.parquet(path := f"{scratch_dir.path}/{subfolder}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = partial(scratch_dir.remove_made, subfolder)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _cleanup_callbacks.pop(df)()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_counting(
    rows: DataFrame, *conditions: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the materialized `rows` followed by the row count for each SQL condition, computed in the same pass."""
    observation = Observation()
    counters = {
        f"count_{index}": F.count_if(F.expr(condition))
        for index, condition in enumerate(conditions)
    }
    df = materialize(
        rows.observe(
            observation, *(counter.alias(name) for name, counter in counters.items())
        )
    )
    counts = observation.get
    return df, *(counts[name] for name in counters)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
