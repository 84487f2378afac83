"""Spark session setup, config overrides and concurrent job submission."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_OVERRIDES_LOCK = threading.Lock()
# Active override values per config key, newest first, followed by the original value.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing comes from ``settings`` or ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Text processing is expensive per byte, so even small shuffles should use every core.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Contexts may overlap across threads; the original value is restored when the last one exits.
    """
    with _OVERRIDES_LOCK:
        for key, value in settings.items():
            _overrides.setdefault((spark, key), [spark.conf.get(key, None)]).insert(
                0, value
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            for key, value in settings.items():
                values = _overrides[spark, key]
                values.remove(value)
                if values[0] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, values[0])
                if len(values) == 1:
                    del _overrides[spark, key]


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable], max_workers: int = 8
) -> list:
    """Run independent actions concurrently in the caller's job group and return their results."""
    inherit = inheritable_thread_target(spark)
    wrapped_actions = [
        inherit(partial(copy_context().run, action)) for action in actions
    ]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda action: action(), wrapped_actions))
