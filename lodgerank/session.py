"""SparkSession creation and related utilities."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from functools import wraps
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_wide_jobs: Counter[SparkSession] = Counter()
_conf_restore_stacks: dict[SparkSession, ExitStack] = defaultdict(ExitStack)
_wide_jobs_lock = Lock()


def build_session(
    app_name: str = "lodgerank", local_cores: int | None = None
) -> SparkSession:
    """Get or create a session from the ``spark-submit`` config, or in local mode if ``local_cores`` is set."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", "12g")
            .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
            .config("spark.buffer.pageSize", "4m")
            .config("spark.sql.artifact.isolation.enabled", "false")
        )
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with ``settings`` applied, without affecting jobs that use the original."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    # Allow copying core configs, such as the checkpoint directory, which a builder can set on a running session.
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def for_wide_rows(job: Callable[..., T]) -> Callable[..., T]:
    """Decorate a job that writes wide rows to limit whole-stage code generation while it runs.

    For wide rows, whole-stage codegen produces methods that the JVM JIT-compiles late or not at all, so
    ``spark.sql.codegen.maxFields`` is lowered unless already set. The setting is restored when the last
    decorated job running in the session finishes.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> T:
        with _wide_jobs_lock:
            if not _wide_jobs[spark]:
                codegen_settings = filter_unset_settings(
                    spark, {"spark.sql.codegen.maxFields": "30"}
                )
                _conf_restore_stacks[spark].enter_context(
                    session_settings(spark, codegen_settings)
                )
            _wide_jobs[spark] += 1
        try:
            return job(spark, *args, **kwargs)
        finally:
            with _wide_jobs_lock:
                _wide_jobs[spark] -= 1
                if not _wide_jobs[spark]:
                    del _wide_jobs[spark]
                    _conf_restore_stacks.pop(spark).close()

    return wrapper


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid running a job on Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to use otherwise idle cores, and return the results in input order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
