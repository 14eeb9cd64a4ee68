"""Intermediate tables in the cluster's shared staging folder.

A result that is read several times, or that feeds the next loop iteration, is written as Parquet
under ``spark.checkpoint.dir``. Such a table survives executor loss, truncates the lineage,
and gives the optimizer accurate size statistics for choosing join strategies.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import SharedPath

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_staging_folder(spark: SparkSession) -> str:
    """Return the staging folder shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="footfall-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the staging folder."""
    parent = _scope_folder.get() or get_staging_folder(spark).rstrip("/")
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new folder that is deleted on exit.

    DataFrames built inside the block must be written out before it ends.
    """
    scratch_folder = new_scratch_path(spark, "footfall")
    token = _scope_folder.set(scratch_folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        SharedPath(spark, scratch_folder).delete()


def write_and_scan(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a scan of it.

    The ``_SUCCESS`` marker is skipped because no other job watches the folder.
    """
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to an intermediate table and return a scan of it."""
    return write_and_scan(df, new_scratch_path(df.sparkSession, "table"))


def materialize_bucketed(df: DataFrame, n_buckets: int, column: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed so joins and grouping on ``column`` avoid a shuffle.

    Spark reads buckets only through its catalog. The entry is dropped at once; the files remain.
    """
    spark = df.sparkSession
    table_name = f"footfall_{uuid.uuid4().hex}"
    path = SharedPath(spark, new_scratch_path(spark, "table")).qualified()
    df.write.bucketBy(n_buckets, column).saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_alone(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return write_and_scan(build_fn(), path)


def make_iteration_materializer(
    spark: SparkSession,
) -> Callable[[Callable[[], DataFrame]], DataFrame]:
    """Return a :func:`materialize_alone` variant for loops that deletes the previous call's table."""
    paths: list[str] = []

    def materialize_iteration(build_fn: Callable[[], DataFrame]) -> DataFrame:
        paths.append(new_scratch_path(spark, "table"))
        with scratch_scope(spark):
            table = write_and_scan(build_fn(), paths[-1])
        if len(paths) > 1:
            SharedPath(spark, paths.pop(0)).delete()
        return table

    return materialize_iteration


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
