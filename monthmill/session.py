"""Spark session setup, shared scratch storage, size estimates and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from monthmill.sources.filesystem import resolve_path, get_fs_and_path

SETTINGS = {
    # Adaptive query execution sizes output files and handles skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A build runs many short queries without Python UDFs; these reduce per-query startup overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above this many groups per task (default 128), sketches fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Without ``master``, ``spark-submit`` decides where it runs."""
    builder = SparkSession.builder.appName("monthmill").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under the shared one that ``spark.checkpoint.dir`` points to."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{resolve_path(spark, checkpoint_dir)}/{prefix}_{uuid.uuid4().hex[:16]}"


class ScratchStorage:
    """Shared storage for intermediate results. As a context manager, it deletes them on exit.

    A materialized DataFrame survives executor loss and has no lineage. Spark also knows its actual
    size, so a join broadcasts it only if it is under the session's broadcast threshold.
    """

    def __init__(self) -> None:
        self._own_folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._own_folders)

    def store(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write ``rows`` as Parquet to a new folder and read them back."""
        spark = rows.sparkSession
        folder = new_scratch_path(spark, "stage")
        rows.write.options(**options or {}).parquet(folder)
        stored_df = spark.read.schema(rows.schema).parquet(folder)
        self._own_folders[stored_df] = folder
        return stored_df

    def store_and_measure(
        self, rows: DataFrame, agg_expr: Column
    ) -> tuple[DataFrame, int]:
        """Store ``rows`` and compute an integer aggregate in the same pass (0 if null)."""
        observation = Observation()
        stored_df = self.store(rows.observe(observation, agg_expr.alias("measure")))
        return stored_df, observation.get.get("measure") or 0

    def release(self, *dfs: DataFrame) -> None:
        """Delete DataFrames stored by this instance. They must not be read afterwards."""
        for df in dfs:
            fs, path = get_fs_and_path(df.sparkSession, self._own_folders.pop(df))
            fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in :class:`ScratchStorage`, keeping the files for later reads."""
    return ScratchStorage().store(rows)


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a :class:`ScratchStorage` copy of ``rows`` and delete it on exit."""
    with ScratchStorage() as scratch:
        yield scratch.store(rows)


def materialize_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute an integer aggregate in the same pass (0 if null)."""
    return ScratchStorage().store_and_measure(rows, agg_expr)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file-based for scans, conservative after joins."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_concurrently[Item, Result](
    spark: SparkSession,
    fn: Callable[[Item], Result],
    items: Iterable[Item],
    max_parallel: int = 4,
) -> list[Result]:
    """Apply ``fn`` to independent items in a thread pool so that their Spark jobs can overlap.

    Results keep the order of ``items``. The jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_parallel) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn), item) for item in items
        ]
        return [future.result() for future in futures]
