"""Ingestion jobs: topic routing, deduplication and late payment reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, min_by, struct, when

from cardwatch import schemas
from cardwatch.functions.times import seconds_between
from cardwatch.operators import running
from cardwatch.operators.timelines import Timelines
from cardwatch.operators.validation import PAYMENT_FIELDS, valid_payments
from cardwatch.streaming.runner import LiveTable, MicroBatch, StreamJob
from cardwatch.streaming.sinks import AppendTable, KeyedTable


def route_topics(messages: DataFrame, job: StreamJob) -> LiveTable:
    """Write every message unchanged, partitioned by `route`: payments, alarms or other."""
    route = (
        when(col("topic") == schemas.TRANSACTIONS_TOPIC, "payments")
        .when(col("topic") == schemas.ALARMS_TOPIC, "alarms")
        .otherwise("other")
    )
    return job.start_files(messages.withColumn("route", route), "messages", "route")


def drop_resends(payments: DataFrame, job: StreamJob) -> LiveTable:
    """Deduplicate payments, appending only the first occurrence however late a duplicate arrives.

    `dropDuplicates` would keep an arbitrary row when duplicates share a micro-batch. An aggregation
    selects the earliest instead, and only the batch that first sees the payment emits it.
    """

    def deduplicate(valid_df: DataFrame) -> DataFrame:
        with_batch_time = valid_df.withColumn("batch_time", current_timestamp())
        originals = with_batch_time.groupBy(*PAYMENT_FIELDS).agg(
            min_by(struct(*payments.columns), "seq").alias("original"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        return originals.filter("is_new").select("original.*")

    payments_table = AppendTable(payments.sparkSession, f"{job.output}/payments")
    query = job.start_aggregation(
        valid_payments(payments),
        deduplicate,
        lambda batch: payments_table.append(batch.rows, batch.id),
    )
    return LiveTable(query, payments_table.read)


def report_late_payments(payments: DataFrame, job: StreamJob) -> LiveTable:
    """Append payments whose event time is before `progress_ts`, the maximum seen so far.

    Spark's watermark advances once per batch, whereas `progress_ts` advances per payment. The
    whole stream is treated as one timeline, which is split into segments like any hot key.
    """
    spark = payments.sparkSession
    late_payments_table = AppendTable(spark, f"{job.output}/late_payments")
    progress_table = KeyedTable(spark, f"{job.restart}/progress", ["stream"])

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        old_progress = progress_table.read(batch.id)
        aggregates = {"progress_ts": running.maximum(col("ts"))}
        with_progress = (
            Timelines.of(batch_df, "stream").scan(aggregates, old_progress).rows
        )
        with_progress = with_progress.select("seq", "card_id", "ts", "progress_ts")
        with_lateness = with_progress.withColumn(
            "late_sec", seconds_between("ts", "progress_ts")
        )
        late_payments_table.append(with_lateness.filter(col("late_sec") > 0), batch.id)

        event_times = batch_df.select("stream", col("ts").alias("progress_ts"))
        event_times = (
            event_times
            if old_progress is None
            else event_times.unionByName(old_progress)
        )
        new_progress = event_times.groupBy("stream").agg(
            F.max("progress_ts").alias("progress_ts")
        )
        progress_table.upsert(new_progress, batch.id)

    events = valid_payments(payments).select(
        "seq", "card_id", "ts", lit(0).alias("stream")
    )
    return LiveTable(
        job.start_batches(events, process_batch, ordered_by="seq"),
        late_payments_table.read,
    )
