"""Sampling and broadcast helpers with size limits that are independent of corpus size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from cardwatch.functions.planning import nested_literal
from cardwatch.operators.skew import salted_join
from cardwatch.sources.folders import checkpointed

BROADCAST_SETTING = "spark.cardwatch.maxBroadcastBytes"
MAX_CLASSES = 1_000

_DEFAULT_BROADCAST_BYTES = 16 << 20
_BYTES_PER_ROW = 64


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1), so that task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def class_sizes(df: DataFrame, label_col: str) -> dict:
    """Return the row count for each value of `label_col`, which must not contain nulls."""
    class_counts = dict(df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect())
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values; is it really a class?"
        )
    return class_counts


def balanced_sample(
    df: DataFrame, label_col: str, class_counts: dict, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` distinct rows by `doc_id` hash, with an equal quota per class.

    `class_counts` is the result of `class_sizes`. A class below its quota is included in full.
    """
    count_map = nested_literal(
        {str(label): count for label, count in class_counts.items()},
        "MAP<STRING, BIGINT>",
    )
    rank = deterministic_uniform("doc_id") * count_map[col(label_col).cast("string")]
    sampled_df = df.filter(rank < max_rows / max(len(class_counts), 1)).distinct()
    return sampled_df.orderBy(rank, *df.columns).limit(max_rows)


def fits_broadcast(df: DataFrame, row_bytes: Column) -> bool:
    """Check whether `df` fits within `spark.cardwatch.maxBroadcastBytes`. Triggers a Spark job."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (df.agg(F.sum(row_bytes + _BYTES_PER_ROW)).first()[0] or 0) <= max_bytes


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str, row_id: str
) -> DataFrame:
    """Join skewed data to a lookup table with unique keys, by broadcast if it fits, else by salting."""
    lookup_df = checkpointed(lookup_df)
    if fits_broadcast(lookup_df, octet_length(to_json(struct("*")))):
        return df.join(broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, how, row_id)
