"""Parquet tables with idempotent appends and upserts for micro-batches.

Each batch has a directory derived from its ID, and each write attempt gets a new subdirectory.
Only completed attempts are read, and a replayed batch skips the write if one already exists.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number

from cardwatch.sources import folders

_VERSION, _BUCKET = "_version", "_bucket"
_RUN_NAME = re.compile(r"(?P<last>\d+)-from-(?P<first>\d+)")

_NUM_BUCKETS = 1 << 20
_ROW_GROUP_BYTES = 2 << 20
# Above this many buckets, predicate pushdown would skip almost no row groups.
_MAX_FETCHED_BUCKETS = 20_000


@dataclass(frozen=True)
class AppendTable:
    """An append-only table."""

    spark: SparkSession
    path: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        _write_once(rows, f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame | None:
        """Return all committed rows, or None if no batch has been written yet."""
        paths = folders.list_completed(self.spark, f"{self.path}/batch=*/attempt=*")
        return self.spark.read.parquet(*paths) if paths else None


class _Run(NamedTuple):
    """A directory of the rows changed in a range of versions starting at `first`."""

    folder: str
    first: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Batch cost scales with the keys touched.

    Each batch writes only its changed rows as a run, and reads take the latest row per key. Once
    there are `max_runs` runs, a batch compacts the most recent ones into its own, stopping before
    a much larger run. A large table is thus rewritten only after a comparable volume of changes.
    Files are sorted by a hash bucket of the first key, so point lookups skip nearly all row groups.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_runs: int = 12

    def initialize(self, rows: DataFrame | None) -> None:
        """Write the initial contents, unless the table already exists."""
        if rows is not None and not self._runs(None):
            self._write(rows, 0, 0)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace rows, which must be unique per key. They may add new columns."""
        version, runs = batch_id + 1, self._runs(batch_id)
        if len(runs) < self.max_runs:
            self._write(rows, version, version)
            return
        sizes = [folders.size_in_bytes(self.spark, run.folder) for run in runs]
        large_run_indices = (
            i for i in range(2, len(runs)) if sizes[i] > 2 * sum(sizes[:i])
        )
        runs_to_compact = runs[: next(large_run_indices, len(runs))]
        combined = _with_version(rows, version).unionByName(
            self._scan(runs_to_compact), allowMissingColumns=True
        )
        self._write(
            self._newest(combined).drop(_VERSION, _BUCKET),
            runs_to_compact[-1].first,
            version,
        )

    def read(
        self, before_batch: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the latest snapshot, or the snapshot as of the start of batch `before_batch`.

        Returns None if nothing had been written by then. `matching` filters the result with a
        semi join on its columns, which must be a subset of the key columns.
        """
        runs = self._runs(before_batch)
        if not runs:
            return None
        rows = self._scan(runs)
        if matching is not None:
            candidates = rows.filter(self._in_buckets_of(matching, runs))
            rows = candidates.join(
                matching.distinct(), matching.columns, "semi"
            ).select(rows.columns)
        return (self._newest(rows) if len(runs) > 1 else rows).drop(_VERSION, _BUCKET)

    def _scan(self, runs: list[_Run]) -> DataFrame:
        latest_df = self.spark.read.parquet(runs[0].folder)
        return self.spark.read.schema(latest_df.schema).parquet(
            *(run.folder for run in runs)
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(col(self.keys[0]).cast("string")), lit(_NUM_BUCKETS))

    def _in_buckets_of(self, matching: DataFrame, runs: list[_Run]) -> Column:
        """Build a bucket-pruning predicate that keeps all matching rows, and possibly others."""
        sizes = (
            folders.size_in_bytes(self.spark, run.folder) for run in reversed(runs)
        )
        if self.keys[0] not in matching.columns or all(
            size < _ROW_GROUP_BYTES for size in sizes
        ):
            return lit(True)
        buckets = (
            matching.select(self._bucket()).distinct().take(_MAX_FETCHED_BUCKETS + 1)
        )
        if not 0 < len(buckets) <= _MAX_FETCHED_BUCKETS:
            return lit(bool(buckets))
        return expr(f"{_BUCKET} IN ({', '.join(str(row[0]) for row in buckets)})")

    def _newest(self, rows: DataFrame) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*self.keys).orderBy(desc(_VERSION)))
        return rows.withColumn("_age", rank).filter(col("_age") == 1).drop("_age")

    def _write(self, rows: DataFrame, first_version: int, last_version: int) -> None:
        bucketed = _with_version(rows, last_version).withColumn(_BUCKET, self._bucket())
        options = {"parquet.block.size": str(_ROW_GROUP_BYTES)}
        run_path = f"{self.path}/{last_version:010d}-from-{first_version}"
        _write_once(bucketed.sortWithinPartitions(_BUCKET), run_path, **options)

    def _runs(self, last_version: int | None) -> list[_Run]:
        """List the completed runs that make up a table version, newest first."""
        names = sorted(folders.list_child_names(self.spark, self.path), reverse=True)
        runs = []
        for match in filter(None, map(_RUN_NAME.fullmatch, names)):
            if last_version is None or int(match["last"]) <= last_version:
                for attempt_path in folders.list_completed(
                    self.spark, f"{self.path}/{match[0]}/attempt=*"
                ):
                    runs.append(_Run(attempt_path, int(match["first"])))
                    last_version = int(match["first"]) - 1
        return runs


def _write_once(rows: DataFrame, path: str, **options: str) -> None:
    if folders.list_completed(rows.sparkSession, f"{path}/attempt=*"):
        # Upstream stateful operators commit their state only when their output is consumed.
        rows.write.format("noop").mode("append").save()
    else:
        folders.write_with_success_marker(
            rows.write.options(**options), f"{path}/attempt={uuid.uuid4().hex}"
        )


def _with_version(rows: DataFrame, version: int) -> DataFrame:
    return rows.withColumn(_VERSION, lit(version).cast("bigint"))
