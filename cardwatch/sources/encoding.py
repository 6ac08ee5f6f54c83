"""Encode typed payments and alarms as JSON messages, in batch or streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when
from pyspark.sql.types import StructType, TimestampType

from cardwatch import schemas
from cardwatch.functions.times import to_epoch_seconds

# Alarm table columns used only for ordering and partitioning, and omitted from messages.
_EXCLUDED_COLUMNS = frozenset({"seq", "payment_seq", "alarm_date"})


def encode_payment_messages(payments: DataFrame) -> DataFrame:
    """Encode valid payments as message log rows, each with a `message_key`.

    Messages are keyed by user ID, so a partitioned topic preserves per-user and per-card order.
    """
    payload = struct(
        "card_id",
        "user_id",
        "value",
        "latitude",
        "longitude",
        to_epoch_seconds("ts").alias("timestamp"),
        "available_limit",
        "anomaly",
        "anomaly_type",
    )
    return payments.select(
        col("seq").alias("msg_seq"),
        lit(schemas.TRANSACTIONS_TOPIC).alias("topic"),
        col("ts").alias("appended_at"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("payload"),
        col("user_id").cast("string").alias("message_key"),
    )


def encode_alarm_json(alarm_schema: StructType) -> Column:
    """Serialize an alarm row as JSON. Fields of other alarm types are null and are omitted."""
    fields = {
        column.name: (
            to_epoch_seconds(column.name)
            if column.dataType == TimestampType()
            else col(column.name)
        )
        for column in alarm_schema
        if column.name not in _EXCLUDED_COLUMNS
    }
    if "low_count" in fields:
        fields["count"] = fields.pop("low_count")
    for prefix in ("current", "previous"):
        if f"{prefix}_lat" in fields:
            lat = fields.pop(f"{prefix}_lat")
            lon = fields.pop(f"{prefix}_lon")
            location = struct(lat.alias("lat"), lon.alias("lon"))
            fields[f"{prefix}_location"] = when(lat.isNotNull(), location)
    payload = struct(*(value.alias(key) for key, value in fields.items()))
    return to_json(payload, {"ignoreNullFields": "true"})
