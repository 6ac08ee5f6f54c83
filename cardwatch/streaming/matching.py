"""Match an alarm stream to a payment stream, regardless of which side arrives first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence

from cardwatch.functions.numbers import floor_div
from cardwatch.functions.times import DAY, period_number
from cardwatch.operators.matching import MATCH_TOLERANCE, matched_alarms
from cardwatch.operators.validation import filter_complete_alarms, valid_payments
from cardwatch.sources import folders
from cardwatch.streaming.runner import LiveTable, MicroBatch, StreamJob
from cardwatch.streaming.sinks import KeyedTable

# A new payment affects alarms within the match tolerance, so their other candidate payments can
# be up to twice the tolerance away from it.
_TIME_BUCKET_SIZE = 2 * MATCH_TOLERANCE
# Buffered events are partitioned by day modulo this value, which bounds the partition count.
_NUM_DAY_PARTITIONS = 4_096


def match_streams(payments: DataFrame, feed: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain the output table `matches`, with one row per alarm that has a matching payment.

    Late data is never dropped, so a stream-stream join would hold both streams in state
    indefinitely and emit every matching pair. Instead, both are buffered in a table, and each batch
    recomputes matches only for its new alarms and those affected by its new payments.
    """
    spark = payments.sparkSession
    buffer_path = f"{job.restart}/waiting"
    matches_table = KeyedTable(spark, f"{job.output}/matches", ["alarm_seq"])

    def process_batch(batch: MicroBatch) -> None:
        new_events = batch.cache(batch.rows)
        by_day = new_events.withColumn("day", _day_partition(col("tick"))).hint(
            "rebalance", "day"
        )
        by_day.sortWithinPartitions("day", "tick").write.parquet(
            buffer_path, "append", "day"
        )
        alarms = filter_complete_alarms(new_events)
        candidates = new_events
        if batch.id > 0:
            candidates = batch.cache(_around(buffer_path, new_events))
            affected_alarms = matched_alarms(
                filter_complete_alarms(candidates), _filter_payments(new_events)
            )
            alarms = alarms.union(affected_alarms.select(alarms.columns))
        matches_table.upsert(
            matched_alarms(alarms.distinct(), _filter_payments(candidates)), batch.id
        )

    payment_events = valid_payments(payments).select("seq", "card_id", "ts", "value")
    events = payment_events.unionByName(
        filter_complete_alarms(feed), allowMissingColumns=True
    )
    events = events.withColumn(
        "tick", period_number(coalesce("ts", "alarm_time"), _TIME_BUCKET_SIZE)
    )
    return LiveTable(job.start_batches(events, process_batch), matches_table.read)


def _filter_payments(events: DataFrame) -> DataFrame:
    return events.dropna(subset="seq")


def _day_partition(time_bucket: Column) -> Column:
    return pmod(
        floor_div(time_bucket, DAY // _TIME_BUCKET_SIZE), lit(_NUM_DAY_PARTITIONS)
    )


def _around(buffer_path: str, new_events: DataFrame) -> DataFrame:
    """Read buffered events within one time bucket of a new event for the same card.

    Only the relevant day partitions are scanned. The result is deduplicated because a replayed
    batch appends its events again.
    """
    spark = new_events.sparkSession
    time_bucket = col("tick")
    join_keys = new_events.select(
        "card_id", explode(sequence(time_bucket - 1, time_bucket + 1)).alias("tick")
    )
    partitions = {
        f"day={day}"
        for (day,) in join_keys.select(_day_partition(time_bucket)).distinct().collect()
    }
    paths = [
        f"{buffer_path}/{name}"
        for name in folders.list_child_names(spark, buffer_path)
        if name in partitions
    ]
    buffered_events = spark.read.schema(new_events.schema).parquet(*paths)
    return buffered_events.join(
        join_keys.distinct(), ["card_id", "tick"], "semi"
    ).distinct()
