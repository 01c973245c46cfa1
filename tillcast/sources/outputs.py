"""Versioned job outputs with atomic commits.

Each run writes a new numbered version in its output folder and commits it by writing ``_report.json``. Readers use
the latest committed version. A rerun therefore replaces the output atomically, an interrupted run has no visible
effect, and no job ever deletes a file. Only one run may write to a folder at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import named
from tillcast.errors import MissingInputError
from tillcast.runtime import new_folder
from tillcast.sources import csv_files, files
from tillcast.sources.tables import get_table_path

_REPORT_FILENAME = "_report.json"
_VERSION_PATTERN = re.compile(r"v(\d{6,})")

log = logging.getLogger(__name__)


@dataclass
class Output:
    """One version of a job's output: its tables, files and report metadata (``facts``)."""

    spark: SparkSession
    root: str
    version: int
    facts: dict[str, Any] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """This version's folder. It has the layout of a data folder, so another job can use it as input."""
        return f"{self.root.rstrip('/')}/v{self.version:06d}"

    def path(self, name: str) -> str:
        """Return the path of a file or folder within this version."""
        return f"{self.folder}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back so downstream steps do not recompute it."""
        path = get_table_path(self.folder, name)
        df.write.partitionBy(*partition_by).parquet(path)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return (
            stored_df.select([named(column) for column in df.columns])
            if partition_by
            else stored_df
        )

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a folder of CSV files with headers."""
        csv_files.write_csv(df, self.path(name), partition_by)

    def report(self, **metadata: Any) -> None:
        """Log run metadata and add it to the report."""
        for name, value in metadata.items():
            log.info("%s: %s", name, value)
        self.facts.update(metadata)


@contextmanager
def publish(
    spark: SparkSession, root: str | None, after: int | None = None
) -> Iterator[Output]:
    """Yield the next version under ``root``, or in a new shared folder, and commit it if the block succeeds.

    A run based on version ``after`` fails if another run has since committed a later version.
    """
    root = root or new_folder(spark)
    output = Output(
        spark,
        root,
        1 + (max(_list_versions(spark, root), default=0) if after is None else after),
    )
    while files.exists(spark, output.folder):
        if files.exists(spark, output.path(_REPORT_FILENAME)):
            raise FileExistsError(f"{output.folder} was written by another run.")
        output.version += 1
    yield output
    files.write_json(spark, output.path(_REPORT_FILENAME), output.facts)
    log.info("published %s", output.folder)


def find_latest(spark: SparkSession, root: str) -> Output | None:
    """Return the latest committed version under ``root``, or ``None`` if there is none."""
    for version in sorted(_list_versions(spark, root), reverse=True):
        output = Output(spark, root, version)
        if files.exists(spark, output.path(_REPORT_FILENAME)):
            output.facts = files.read_json(
                spark, output.path(_REPORT_FILENAME), "the report"
            )
            return output
    return None


def latest(spark: SparkSession, root: str, what: str = "a finished output") -> Output:
    """Return the latest committed version under ``root``, or raise ``MissingInputError`` if there is none."""
    output = find_latest(spark, root)
    if output is None:
        raise MissingInputError(f"Cannot find {what} in {root}.")
    return output


def _list_versions(spark: SparkSession, root: str) -> list[int]:
    return [
        int(match[1])
        for name in files.list_names(spark, root)
        if (match := _VERSION_PATTERN.fullmatch(name))
    ]
