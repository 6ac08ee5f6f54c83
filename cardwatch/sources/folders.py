"""Folder utilities for any Hadoop-compatible file system."""

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cardwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the output of one run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Truncate lineage with an eager, reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_with_success_marker(writer: DataFrameWriter, folder: str) -> None:
    """Write Parquet to a new folder, forcing the `_SUCCESS` marker that `list_completed` needs."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        folder
    )


def list_completed(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob pattern and contain a `_SUCCESS` marker."""
    fs, marker_glob = _resolve_hadoop_path(spark, f"{pattern}/_SUCCESS")
    markers = fs.globStatus(marker_glob) or ()
    return [marker.getPath().getParent().toString() for marker in markers]


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def replace_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the Spark part files in a folder, replacing `old_suffix` with `new_suffix`."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/part-*{old_suffix}")
    for status in fs.globStatus(pattern) or ():
        source = status.getPath()
        _, target = _resolve_hadoop_path(
            spark, source.toString().removesuffix(old_suffix) + new_suffix
        )
        if not fs.rename(source, target):
            raise OSError(f"could not rename {source}")


def append_in_order(writer: DataFrameWriter, spark: SparkSession, folder: str) -> None:
    """Append Parquet files one at a time, with strictly increasing names and modification times."""
    # Readers skip names that start with an underscore.
    fs, staging_path = _resolve_hadoop_path(
        spark, f"{folder}/_staging-{uuid.uuid4().hex}"
    )
    writer.parquet(staging_path.toString())
    existing_prefixes = (name.split("-")[0] for name in list_child_names(spark, folder))
    latest_millis = max(
        (int(prefix) for prefix in existing_prefixes if prefix.isdigit()), default=0
    )
    part_files = (
        name
        for name in list_child_names(spark, staging_path.toString())
        if name.startswith("part-")
    )
    sorted_files = sorted(
        part_files, key=lambda name: (int(name.split("-")[1]), len(name), name)
    )
    for millis, name in enumerate(
        sorted_files, max(latest_millis + 1, time.time_ns() // 1_000_000)
    ):
        source = staging_path.suffix(f"/{name}")
        _, target = _resolve_hadoop_path(spark, f"{folder}/{millis}-{name}")
        fs.setTimes(source, millis, -1)
        if not fs.rename(source, target):
            raise OSError(f"could not rename {source}")
    fs.delete(staging_path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
