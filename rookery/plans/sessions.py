"""Plan a step with Spark config overrides, without modifying the caller's session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Maps each parent session to its config at pool creation and its idle isolated sessions.
_SESSION_POOLS: WeakKeyDictionary[SparkSession, tuple[dict, list]] = WeakKeyDictionary()


def fixed_partition_settings(partitions: int) -> dict[str, str]:
    """Return settings that keep all shuffles in a plan co-partitioned.

    A checkpoint preserves its hash partitioning only if adaptive query execution is off. With that
    partitioning known, each iteration of a graph algorithm joins its state to the edges in place
    and shuffles only its combined messages. Skew is handled by `rookery.plans.skew` instead.
    Sketches and lists use sort-based aggregation, which streams over the pre-sorted edges.
    """
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.useObjectHashAggregateExec": "false",
        "spark.sql.shuffle.partitions": str(partitions),
    }


@contextmanager
def planned_with(frame: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield `frame` in an isolated session with the caller's config overridden by `settings`.

    Run the DataFrame inside the `with` block, because the session returns to the pool on exit.
    The pool is invalidated whenever the caller's config changes.
    """
    spark = frame.sparkSession
    parent_conf = _get_session_settings(spark)
    pool_conf, idle_sessions = _SESSION_POOLS.get(spark, (None, []))
    if pool_conf != parent_conf:
        _SESSION_POOLS[spark] = parent_conf, (idle_sessions := [])
    try:
        session, current_conf = idle_sessions.pop()
    except IndexError:
        session = spark.newSession()
        current_conf = _get_session_settings(session)
    target_conf = {**parent_conf, **settings}
    for name in current_conf.keys() - target_conf.keys():
        session.conf.unset(name)
    for name, value in target_conf.items() - current_conf.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as exc:
            # `getOrCreate` can leave immutable application-level configs in a running session.
            if exc.getCondition() != "CANNOT_MODIFY_CONFIG" or name in settings:
                raise
    try:
        yield rebind_to_session(frame, session)
    finally:
        idle_sessions.append((session, target_conf))


def rebind_to_session(frame: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session of the same application without moving data."""
    dataset_cls = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    plan = frame._jdf.queryExecution().analyzed()
    encoder = frame._jdf.encoder()
    return DataFrame(dataset_cls(session._jsparkSession, plan, encoder), session)


def _get_session_settings(spark: SparkSession) -> dict[str, str]:
    """Fetch `spark.conf.getAll` in one JVM call instead of several per setting."""
    entries = spark._jsparkSession.conf().getAll().mkString("\0").split("\0")
    return dict(entry.split(" -> ", 1) for entry in entries)
