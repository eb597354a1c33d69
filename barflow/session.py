"""Spark session setup and parallel execution helpers. The jobs also work with any other session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # The feature plan alone generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The plan description is rebuilt after every stage; full detail costs more than many stages.
    "spark.sql.ui.explainMode": "simple",
}

# Deletes a query's shuffle files when it ends, rather than at the driver's next garbage collection.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

PARALLEL_STEPS_SETTING = "spark.barflow.parallelSteps"
DEFAULT_PARALLEL_STEPS = 4

Result = TypeVar("Result")

_enable_lock = Lock()
_enabled_sessions: list[tuple[SparkSession, str]] = []


def build_session(
    name: str = "barflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and directories are left to `spark-submit`."""
    builder = SparkSession.builder.appName(name).config(
        map=SETTINGS | dict(settings or {})
    )
    return builder.getOrCreate()


@contextmanager
def enabled_by_default(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a setting for the duration of the block, unless the session already sets it.

    If blocks overlap across threads, the setting stays enabled until the last one exits.
    """
    key = (spark, setting)
    with _enable_lock:
        if (
            is_managed := key in _enabled_sessions
            or spark.conf.get(setting, None) is None
        ):
            spark.conf.set(setting, "true")
            _enabled_sessions.append(key)
    try:
        yield
    finally:
        if is_managed:
            with _enable_lock:
                _enabled_sessions.remove(key)
                if key not in _enabled_sessions:
                    spark.conf.unset(setting)


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent fits or writes in a thread pool to keep executors busy between stages."""
    max_workers = int(
        spark.conf.get(PARALLEL_STEPS_SETTING, str(DEFAULT_PARALLEL_STEPS))
    )
    pool = ThreadPoolExecutor(max_workers)
    try:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
