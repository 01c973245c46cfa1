"""Spark session utilities: the shared staging directory, reliable checkpoints and concurrent actions."""

import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.errors import InputError
from tillcast.sources.files import to_local_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_BYTES_PER_PARTITION = 2**19
_folder_lock = threading.Lock()


def get_staging_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        staging_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not staging_dir:
            if sc.master.partition("[")[0] != "local":
                raise InputError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            staging_dir = tempfile.mkdtemp(prefix="tillcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(staging_dir)
    return staging_dir.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the staging directory."""
    return f"{get_staging_dir(spark)}/tillcast-{uuid.uuid4().hex}"


@contextmanager
def mounted_scratch(spark: SparkSession) -> Iterator[Path | None]:
    """Yield a temporary staging subdirectory that Python tasks can access directly, and delete it on exit.

    Yields ``None`` if the staging directory is accessible only through Spark, as on HDFS or an object store.
    """
    scratch_dir = to_local_path(spark, new_folder(spark))
    if scratch_dir is None:
        yield None
        return
    scratch_dir.mkdir(parents=True)
    try:
        # Copy the parent's permissions because executors may run as other users.
        shutil.copymode(scratch_dir.parent, scratch_dir)
        yield scratch_dir
    finally:
        shutil.rmtree(scratch_dir, ignore_errors=True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the staging directory so that it survives executor loss."""
    get_staging_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the staging directory and read it back.

    Unlike a checkpoint, the result is compressed and columnar. The upstream shuffle files are no longer needed after
    the write, so Spark is configured to clean them up immediately.
    """
    spark = frame.sparkSession
    path = new_folder(frame.sparkSession)
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to use idle cores, and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(frame: DataFrame) -> int:
    """Return the shuffle partition count, reduced for a small DataFrame but not below the default parallelism."""
    max_partitions = get_shuffle_partitions(frame.sparkSession)
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if max_partitions <= cores:
        return max_partitions
    estimated_bytes = int(
        str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return min(max_partitions, max(cores, estimated_bytes // _MIN_BYTES_PER_PARTITION))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow embeds them in the plan, so no Python worker starts."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
