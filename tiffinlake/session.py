"""SparkSession setup and session-dependent helpers."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
TUNING_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unless this is enabled, shuffle files from completed queries remain until garbage collection.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()


def build_session(
    app_name: str = "tiffinlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession.

    The master, memory and shuffle partition count come from the cluster or `settings`.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**TUNING_CONFIG, **(settings or {})}
    )
    return builder.getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless the session already defines its own.

    The default is reference-counted and unset when the last thread exits the context.
    """
    with _defaults_lock:
        use_default = (
            _default_ref_counts[spark, name] > 0 or spark.conf.get(name, None) is None
        )
        if use_default:
            spark.conf.set(name, value)
            _default_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        if use_default:
            with _defaults_lock:
                _default_ref_counts[spark, name] -= 1
                if not _default_ref_counts[spark, name]:
                    del _default_ref_counts[spark, name]
                    spark.conf.unset(name)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def constant_frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame of literal rows in the JVM, so reading it needs no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so stragglers do not leave executors idle.

    Waits for all actions, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
