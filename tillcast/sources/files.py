"""Helpers for accessing small metadata files on the Hadoop file system that holds the data."""

import json
import uuid
from pathlib import Path
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillcast.errors import MissingInputError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return the path or glob if it matches anything, otherwise raise ``MissingInputError`` naming ``what``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise MissingInputError(f"Cannot find {what} at {path}.")
    return path


def to_local_path(spark: SparkSession, path: str) -> Path | None:
    """Convert ``path`` to a local path, or return ``None`` if it is not on the local file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def files_digest(spark: SparkSession, path: str, what: str) -> str:
    """Hash the paths, sizes and modification times of the files under ``path`` without reading their contents."""
    files_df = spark.read.load(
        require_path(spark, path, what), "binaryFile", recursiveFileLookup=True
    )
    count, checksum = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{checksum}"


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a JSON file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=2, default=str).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run.")


def read_json(spark: SparkSession, path: str, what: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, require_path(spark, path, what))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
