"""Spark session defaults, and helpers for sharing a session between jobs."""

import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Observation, SparkSession

EVENT_QUEUE_SETTING = "spark.scheduler.listenerbus.eventqueue.capacity"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Adaptive query execution sizes the output files and splits skewed days across write tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Loads repeat many short queries, so skip call site capture and cache more generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A table partitioned by day has hundreds of directories. Avoid one listing task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Write metrics arrive through the listener event queue, so it must not overflow.
    EVENT_QUEUE_SETTING: "200000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tillhouse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master and resources with `spark-submit` or `overrides`."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def new_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session with the same settings, sharing only the cluster and catalog."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Whether this much may go to every executor, by `spark.sql.autoBroadcastJoinThreshold`.

    Spark applies that limit to estimates. The jobs apply it to sizes that they have measured.
    """
    return (
        size_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def get_observed_metrics(
    observation: Observation, patience_seconds: float = 300
) -> dict[str, Any]:
    """Wait for the observed metrics of a completed action and return them.

    Times out after `patience_seconds`, because the listener queue drops events when it is full.
    """
    deadline = time.monotonic() + patience_seconds
    while not observation._jo.future().isCompleted():
        if time.monotonic() > deadline:
            raise TimeoutError(
                f"Spark lost a step's figures; raise {EVENT_QUEUE_SETTING}"
            )
        time.sleep(0.002)
    return observation.get


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so that a small one doesn't leave the cluster idle.

    Returns their results in order. If one fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
