"""Ingestion and export queries for the raw message log and the key-value store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    explode,
    from_json,
    isnull,
    json_object_keys,
    octet_length,
    size,
    sort_array,
    zeroifnull,
)

from cardwatch.functions.times import from_epoch_seconds, utc_date
from cardwatch.jobs import archive, ingestion, log_merging, profile_store
from cardwatch.plans import rules
from cardwatch.plans.data_folder import DataFolder
from cardwatch.streaming import intake

_PAYMENT_MESSAGE_SCHEMA = (
    "timestamp DECIMAL(18,6), value DOUBLE, card_id BIGINT, user_id BIGINT, "
    "available_limit DOUBLE, latitude DOUBLE, longitude DOUBLE, "
    "anomaly BOOLEAN, anomaly_type STRING"
)
_ALARM_MESSAGE_SCHEMA = "alarm_type STRING, card_id BIGINT, alarm_time DECIMAL(18,6)"


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction messages into typed payments, up to each message's first invalid item."""
    data = DataFolder(spark, data_dir)
    return ingestion.ingest_payments(
        data.table("topic_messages"), data.new_output("ingestion")
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction messages and items rejected during ingestion, with the reason."""
    data = DataFolder(spark, data_dir)
    return ingestion.quarantine_payments(
        data.table("topic_messages"), data.new_output("ingestion")
    )


def ingest_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse alarm messages that have a card, time and type, and return their main details."""
    data = DataFolder(spark, data_dir)
    alarms = ingestion.ingest_alarms(
        data.table("topic_messages"), data.new_output("ingestion")
    )
    detail_columns = ("value", "distance_km", "current_lat", "current_lon", "card_id_2")
    return alarms.select(
        "msg_seq", "card_id", "alarm_time", "alarm_type", *detail_columns
    )


def load_card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed card profiles from the key-value store."""
    data = DataFolder(spark, data_dir)
    return ingestion.load_cards(
        data.table("profile_store"), data.new_output("profiles")
    )


def load_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed user profiles from the key-value store."""
    data = DataFolder(spark, data_dir)
    return ingestion.load_users(
        data.table("profile_store"), data.new_output("profiles")
    )


def export_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed profiles as key-value hashes and return one row per field."""
    data = DataFolder(spark, data_dir)
    hashes = profile_store.export_hashes(
        data.cards(), data.users(), data.new_output("export")
    )
    return hashes.select("store_key", explode("entries").alias("field", "text"))


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each log topic to its own folder and return daily message statistics per route."""
    data = DataFolder(spark, data_dir)
    routed = intake.route_topics(
        data.stream("topic_messages"), data.new_job("routing")
    ).final()
    return routed.groupBy("route", utc_date("appended_at").alias("log_date")).agg(
        count("*").alias("n_messages"),
        count_if(isnull("payload")).alias("n_null"),
        F.sum(zeroifnull(octet_length("payload"))).alias("payload_bytes"),
        F.min("msg_seq").alias("first_seq"),
        F.max("msg_seq").alias("last_seq"),
    )


def merge_log_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge broker topics and partitions into one ordered log, counting redeliveries and gaps."""
    data = DataFolder(spark, data_dir)
    return log_merging.merge_log(data.table("broker_log"), data.new_output("merging"))


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived payments as JSON messages and return them with their parsed fields."""
    data = DataFolder(spark, data_dir)
    published = archive.publish_payments(
        data.table("payments"), data.new_output("publishing")
    )
    parsed = published.withColumn(
        "sent", from_json("payload", _PAYMENT_MESSAGE_SCHEMA)
    ).select(
        col("msg_seq").alias("seq"),
        "message_key",
        col("payload").alias("message"),
        size(json_object_keys("payload")).alias("n_keys"),
        "sent.*",
    )
    with_timestamp = parsed.withColumn(
        "timestamp", from_epoch_seconds(col("timestamp"))
    )
    return with_timestamp.withColumnRenamed("timestamp", "ts")


def publish_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's alarms as JSON messages and return them with their parsed fields."""
    output_dir = DataFolder(spark, data_dir).new_output("publishing")
    published = archive.publish_alarms(rules.all_alarms(spark, data_dir), output_dir)
    return published.withColumn(
        "sent", from_json("message", _ALARM_MESSAGE_SCHEMA)
    ).select(
        "seq",
        "payment_seq",
        "sent.alarm_type",
        "sent.card_id",
        from_epoch_seconds(col("sent.alarm_time")).alias("alarm_time"),
        array_join(sort_array(json_object_keys("message")), ",").alias("field_names"),
        "message",
    )
