"""Skew handling for hot keys, such as a fleet card, that have too many rows for one task.

Row counts are estimated from a sample. They only affect how work is distributed across tasks:
every row is still processed, and no result depends on the estimates.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)

MIN_SEGMENT_SETTING = "spark.cardwatch.minSegmentRows"
CUT_POINTS = "_cuts"

# Segment size scales with the table so that the total across all hot keys stays roughly within
# this limit. This makes it safe to collect or broadcast one row per segment.
MAX_SEGMENTS = 16_384

_DEFAULT_MIN_SEGMENT_ROWS = 10_000
_SAMPLES_PER_SEGMENT = 32
# Splitting a key into this many segments or fewer costs more than it saves.
_SKEW_THRESHOLD_SEGMENTS = 4


@dataclass(frozen=True)
class _HotKeys:
    segments: dict[int, int]
    samples_per_segment: int


def get_min_segment_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SEGMENT_SETTING, str(_DEFAULT_MIN_SEGMENT_ROWS)))


def compute_cut_points(
    rows: DataFrame, keys: Sequence[str], order: str, min_rows: int
) -> dict[str, pa.Table | None]:
    """Return each key column's hot keys, with their ascending segment boundaries in `CUT_POINTS`.

    A cut point is the `order` value of the row that starts a segment. It is never the key's first
    row, so no segment is empty. The input is scanned once, regardless of the number of key columns.
    """
    sample, min_samples = _sample(rows, keys, order, min_rows)
    sample.persist()
    try:
        return {key: _cuts(sample, key, order, min_samples) for key in keys}
    finally:
        sample.unpersist()


class SaltedRows:
    """A large, skewed table salted for joins with lookup tables that have few rows per key.

    A hot key's rows are distributed across several salts, and its lookup rows are replicated for
    each. Rows with a null key never match, so they are distributed without any replication.
    """

    def __init__(self, rows: DataFrame, key: str, row_id: str = "seq"):
        spark = rows.sparkSession
        sample, min_samples = _sample(rows, [key], row_id, get_min_segment_rows(spark))
        hot_keys = _find_hot_keys(sample, key, min_samples).segments
        salt_counts = pa.table({key: list(hot_keys), "_salts": list(hot_keys.values())})
        self._key = key
        self._counts = spark.createDataFrame(salt_counts) if hot_keys else None
        row_hash = F.hash(row_id)
        salt = when(col(key).isNull(), row_hash).otherwise(pmod(row_hash, "_salts"))
        self.rows = self._with_salt(rows, salt)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to `lookup` on key and salt. Supports inner, left, semi and anti joins."""
        replicated = self._with_salt(
            lookup, explode(sequence(lit(0), col("_salts") - 1))
        )
        return self.rows.join(replicated, [self._key, "_salt"], how).drop("_salt")

    @contextmanager
    def partitioned(self) -> Iterator[Self]:
        """Yield a copy that is repartitioned and sorted once for all joins within the context.

        The rows are cached with their lineage, so losing an executor only requires recomputing
        its partitions.
        """
        n_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        cached = copy(self)
        join_keys = [self._key, "_salt"]
        cached.rows = (
            self.rows.repartition(n_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        try:
            yield cached
        finally:
            cached.rows.unpersist()

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._counts is None:
            with_counts = df.withColumn("_salts", lit(1))
        else:
            with_counts = df.join(broadcast(self._counts), self._key, "left").fillna(
                {"_salts": 1}
            )
        return with_counts.withColumn("_salt", salt).drop("_salts")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    row_id: str = "seq",
) -> DataFrame:
    """Join a large, skewed table to a lookup table with few rows per key. See `SaltedRows`."""
    return SaltedRows(rows, key, row_id).join(lookup, how)


def _sample(
    rows: DataFrame, keys: Sequence[str], row_id: str, min_rows: int
) -> tuple[DataFrame, int]:
    """Return a sample and the number of sampled rows that represent `min_rows` input rows.

    Sampling is hash-based, so it is independent of file layout.
    """
    stride = max(1, min_rows // _SAMPLES_PER_SEGMENT)
    return (
        rows.filter(xxhash64(row_id) % stride == 0).select(*keys, row_id),
        min_rows // stride,
    )


def _cuts(sample: DataFrame, key: str, order: str, min_samples: int) -> pa.Table | None:
    hot_keys = _find_hot_keys(sample, key, min_samples)
    if not hot_keys.segments:
        return None
    # Downsample further on large tables so that the window below processes a bounded number of
    # rows: a few dozen per segment.
    stride = max(1, hot_keys.samples_per_segment // _SAMPLES_PER_SEGMENT)
    in_subsample = col(key).isin(list(hot_keys.segments)) & (
        F.hash(order) % stride == 0
    )
    position = row_number().over(Window.partitionBy(key).orderBy(order)) - 1
    is_cut = (position > 0) & (position % (hot_keys.samples_per_segment // stride) == 0)
    cut_points = (
        sample.filter(in_subsample).withColumn("is_cut", is_cut).filter("is_cut")
    )
    return (
        cut_points.groupBy(key)
        .agg(sort_array(collect_list(order)).alias(CUT_POINTS))
        .toArrow()
    )


def _find_hot_keys(sample: DataFrame, key: str, min_samples: int) -> _HotKeys:
    """Find keys that exceed both the skew threshold and the average shuffle partition size."""
    counts = sample.filter(isnotnull(key)).rollup(key).count()
    counts = counts.filter(col("count") > _SKEW_THRESHOLD_SEGMENTS * min_samples)
    top_counts = counts.orderBy(desc("count")).limit(
        MAX_SEGMENTS // _SKEW_THRESHOLD_SEGMENTS + 1
    )
    sizes = dict(top_counts.collect())
    total = sizes.pop(None, 0)
    samples_per_segment = max(min_samples, math.ceil(total / MAX_SEGMENTS))
    n_partitions = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = max(
        _SKEW_THRESHOLD_SEGMENTS * samples_per_segment, total / n_partitions
    )
    segment_counts = {
        value: size // samples_per_segment
        for value, size in sizes.items()
        if size > threshold
    }
    return _HotKeys(segment_counts, samples_per_segment)
