"""Assign a global arrival order to a message log with multiple topics and partitions.

Offsets only order messages within a partition, and append times may tie or decrease. Messages are
merged by their partition's running maximum append time, which follows append time while
preserving offset order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, xxhash64, zeroifnull

from cardwatch import schemas
from cardwatch.operators import running
from cardwatch.operators.timelines import Timelines
from cardwatch.sources.folders import checkpointed

_MESSAGE_KEYS = ["topic", "partition_id", "msg_offset"]
_COLUMNS = [column.split()[0] for column in schemas.MERGED_LOG.split(", ")]


def merge_partitions(
    deliveries: DataFrame, after: int = 0, already_merged: DataFrame | None = None
) -> DataFrame:
    """Deduplicate messages and assign consecutive sequence numbers starting at `after` + 1.

    The delivery with the lowest `record_id` is kept. `n_deliveries` counts a message's deliveries,
    and `n_missing` counts the offsets skipped before it. Messages in `already_merged` are excluded.
    Only message metadata is sorted, and payloads are joined back at the end. Large partitions and
    the full log are sorted in parallel segments.
    """
    first_appended_at = min_by("appended_at", "record_id").alias("appended_at")
    deduplicated = deliveries.groupBy(_MESSAGE_KEYS).agg(
        F.min("record_id").alias("record_id"),
        first_appended_at,
        count("*").alias("n_deliveries"),
    )
    deduplicated = checkpointed(
        deduplicated.withColumn("lane", xxhash64("topic", "partition_id"))
    )
    max_appended_at = running.maximum(col("appended_at"))
    running_aggs = {
        "reached": max_appended_at,
        "last_offset": running.maximum(col("msg_offset")),
    }
    messages = Timelines.of(deduplicated, "lane", "msg_offset").scan(running_aggs).rows
    messages = messages.select(
        *deduplicated.columns,
        max_appended_at.including_own("reached").alias("order_time"),
        zeroifnull(col("msg_offset") - 1 - col("last_offset")).alias("n_missing"),
    )
    if already_merged is not None:
        messages = messages.join(already_merged, _MESSAGE_KEYS, "anti")

    global_order_cols = {"lane": lit(0), "rank": struct("order_time", *_MESSAGE_KEYS)}
    log = Timelines.of(
        checkpointed(messages).withColumns(global_order_cols), "lane", "rank"
    )
    counted = log.scan({"n_earlier": running.count()}).rows
    numbered = counted.withColumn("msg_seq", col("n_earlier") + after + 1)
    return numbered.join(deliveries.select("record_id", "payload"), "record_id").select(
        _COLUMNS
    )
