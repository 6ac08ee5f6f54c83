"""Kafka source and sink for the message log. Requires Spark's Kafka connector on the classpath.

Transactions must be keyed by user, as in `encode_payment_messages`, because Kafka guarantees
ordering only within a partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from cardwatch import schemas
from cardwatch.operators.log_order import merge_partitions

_POSITIONS_PER_BATCH = 2**36


def stream_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] = (schemas.TRANSACTIONS_TOPIC,),
    max_messages_per_batch: int | None = None,
) -> DataFrame:
    """Stream topics from the earliest offsets. Use `as_message_log` as the job's `prepare` step."""
    reader = spark.readStream.format("kafka").options(
        subscribe=",".join(topics),
        startingOffsets="earliest",
        **{"kafka.bootstrap.servers": bootstrap_servers},
    )
    if max_messages_per_batch is not None:
        reader = reader.option("maxOffsetsPerTrigger", max_messages_per_batch)
    return reader.load()


def as_message_log(records: DataFrame, batch_id: int = 0) -> DataFrame:
    """Merge a batch of Kafka records into a message log by append time, preserving offset order."""
    broker_log = records.select(
        struct("topic", "partition", "offset").alias("record_id"),
        "topic",
        col("partition").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )
    merged = merge_partitions(broker_log, after=batch_id * _POSITIONS_PER_BATCH)
    return merged.select("msg_seq", "topic", "appended_at", "payload")


def to_payment_records(messages: DataFrame) -> DataFrame:
    """Convert `encode_payment_messages` output to Kafka records, preserving per-user order."""
    sorted_messages = messages.repartition("message_key").sortWithinPartitions(
        "msg_seq"
    )
    return sorted_messages.select("topic", "message_key", "payload").toDF(
        "topic", "key", "value"
    )


def to_alarm_records(alarms: DataFrame) -> DataFrame:
    """Convert published alarms to Kafka records for the alarm topic, keyed by card ID."""
    return alarms.select(
        lit(schemas.ALARMS_TOPIC).alias("topic"),
        col("card_id").cast("string").alias("key"),
        col("message").alias("value"),
    )


def send_records(records: DataFrame, bootstrap_servers: str) -> None:
    """Write records to their Kafka topics with at-least-once delivery."""
    records.write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()
