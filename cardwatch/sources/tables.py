"""Versioned Parquet tables.

A job replaces a table by writing its next version to a new numbered folder. Readers use the latest
complete version, so a failed run leaves the table unchanged and a job can replace its own input
table. Old versions are never deleted. External tools must read the current version's folder
directly; its path is logged by every job and returned by `get_table_versions`.
"""

import logging
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources import folders

_VERSION_PATTERN = re.compile(r"version-(\d+)")

_log = logging.getLogger(__name__)


class TableVersions(NamedTuple):
    """Paths to the plain Parquet folders of a table's current and superseded versions."""

    current: str
    superseded: list[str]


def read_files(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet file, folder or versioned table. Pass an explicit schema for input data."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(get_current_version_path(spark, path))


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet folder as files are added to it, or replay a single file.

    Jobs sort rows within each micro-batch and treat later batches as later arrivals. By default a
    batch includes all pending files, so file order is irrelevant. With `max_files_per_batch`, file
    modification times must match the arrival order, as they do in logs written by this library.
    Order-dependent jobs fail on an out-of-order batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if folders.is_file(spark, path):
        # The file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{path[:-1]}[{path[-1]}]")
    return reader.parquet(get_current_version_path(spark, path))


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` as the table's new version and return a DataFrame that reads that version."""
    if partition_by is None:
        writer = df.write
    else:
        # Rebalance to write one file per small partition and split large ones across tasks.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    version_path = get_next_version_path(df.sparkSession, path)
    folders.write_with_success_marker(writer, version_path)
    current, superseded = get_table_versions(df.sparkSession, path)
    level = logging.WARNING if superseded else logging.INFO
    _log.log(
        level,
        "Read %s from %s. Superseded: %s.",
        path,
        current,
        superseded or "nothing",
    )
    return (
        df.sparkSession.read.schema(df.schema).parquet(version_path).select(df.columns)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(folders.list_completed(spark, f"{path}/version-*"))


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the table's current version, or `path` itself if it is unversioned."""
    return get_table_versions(spark, path).current


def get_table_versions(spark: SparkSession, path: str) -> TableVersions:
    *superseded, current = sorted(
        folders.list_completed(spark, f"{path}/version-*")
    ) or [path]
    return TableVersions(current, superseded)


def get_next_version_path(spark: SparkSession, path: str) -> str:
    """Return the next version's path, numbered after all existing versions, complete or not."""
    matches = filter(
        None, map(_VERSION_PATTERN.fullmatch, folders.list_child_names(spark, path))
    )
    return (
        f"{path}/version-{1 + max((int(match[1]) for match in matches), default=0):06d}"
    )
