"""Decode raw log messages into typed payments and alarms.

Decoding is stateless, so every function accepts a batch or streaming DataFrame. Malformed input
never fails a job: it is returned as a rejected row with a rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from cardwatch import schemas
from cardwatch.functions import strict_json
from cardwatch.functions.planning import pushdown_barrier
from cardwatch.functions.strict_json import (
    as_boolean,
    as_finite,
    as_integer,
    as_string,
    get_member,
)
from cardwatch.functions.times import from_epoch_seconds_or_null


def _as_time(value: Column) -> Column:
    return from_epoch_seconds_or_null(as_finite(value))


def _as_count(value: Column) -> Column:
    return as_integer(value).try_cast("int")


# Transaction message keys and their parsers.
_REQUIRED_PAYMENT_KEYS = {
    "timestamp": _as_time,
    "value": as_finite,
    "card_id": as_integer,
    "user_id": as_integer,
    "available_limit": as_finite,
    "latitude": as_finite,
    "longitude": as_finite,
}
_PAYMENT_KEYS = _REQUIRED_PAYMENT_KEYS | {
    "anomaly": as_boolean,
    "anomaly_type": as_string,
}

# Alarm message keys. All but the first three are specific to certain alarm types.
_ALARM_KEYS = {
    "card_id": as_integer,
    "alarm_time": _as_time,
    "alarm_type": as_string,
    "value": as_finite,
    "card_limit": as_finite,
    "average": as_finite,
    "previous_transaction_time": _as_time,
    "current_transaction_time": _as_time,
    "previous_value": as_finite,
    "current_value": as_finite,
    "distance_km": as_finite,
    "time_diff_sec": as_finite,
    "estimated_speed_kmh": as_finite,
    "count": _as_count,
    "burst_start": _as_time,
    "transactions_in_burst": _as_count,
    "user_id": as_integer,
    "card_id_2": as_integer,
    "lat1": as_finite,
    "lon1": as_finite,
    "lat2": as_finite,
    "lon2": as_finite,
    "time_diff_seconds": as_finite,
}
_ALARM_LOCATION_KEYS = {"current": "current_location", "previous": "previous_location"}

# Card profile update keys, all of which are required.
_PROFILE_KEYS = {
    "card_id": as_integer,
    "avg_value": as_finite,
    "last_transaction_time": _as_time,
}

# Columns that are named differently from their message key.
_KEY_TO_COLUMN = {
    "timestamp": "ts",
    "count": "low_count",
    "last_transaction_time": "last_ts",
}


def decode_items(messages: DataFrame) -> DataFrame:
    """Decode transaction messages into one row per item.

    A message is a JSON object or an array of objects. A malformed message yields a single row
    with `item_pos` 0. The first invalid item in a message and all later items are rejected with a
    `reason` and their `raw_text`. Split the result with `get_accepted_payments` and
    `get_rejected_items`.
    """
    transactions = _repartition_for_parsing(messages).filter(
        col("topic") == schemas.TRANSACTIONS_TOPIC
    )
    tagged = transactions.select(
        "msg_seq",
        "payload",
        strict_json.tag_strings(col("payload")).alias("tagged"),
        strict_json.starts_with_bracket(col("payload"), "[").alias("is_array"),
    )
    parsed_array = strict_json.parse(col("tagged"), "ARRAY<STRING>")
    item_texts = when(col("is_array"), parsed_array).otherwise(array("tagged"))
    parsed_objects = transform(
        "texts", lambda text: strict_json.parse_object(text, _PAYMENT_KEYS)
    )
    first_invalid_position = array_position(transform("items", _is_complete), False)
    items = (
        tagged.withColumn("texts", item_texts)
        .withColumn("items", transform(parsed_objects, _typed_payment))
        .withColumn("first_bad", first_invalid_position)
        .select(
            "*", posexplode(coalesce("items", array(lit(None)))).alias("index", "item")
        )
    )

    position = col("index") + 1
    is_malformed = when(col("is_array"), isnull("texts")).otherwise(isnull("item"))
    is_rejected = col("first_bad").between(1, position)
    reason = (
        when(is_malformed, "bad_message")
        .when(col("first_bad") == position, "bad_item")
        .when(is_rejected, "after_bad_item")
    )
    item_json = strict_json.as_json(get("texts", col("index")))
    return items.select(
        "msg_seq",
        when(is_malformed, 0).otherwise(position).alias("item_pos"),
        "item.*",
        reason.alias("reason"),
        when(is_malformed, col("payload"))
        .when(is_rejected, item_json)
        .alias("raw_text"),
    )


def get_accepted_payments(items: DataFrame) -> DataFrame:
    return items.filter(col("reason").isNull()).drop("reason", "raw_text")


def get_rejected_items(items: DataFrame) -> DataFrame:
    rejected = items.filter(col("reason").isNotNull())
    return rejected.select("msg_seq", "item_pos", "reason", "raw_text")


def with_log_position(payments: DataFrame) -> DataFrame:
    """Add `seq`, the (`msg_seq`, `item_pos`) sort key used by operators, to decoded payments."""
    return payments.withColumn("seq", struct("msg_seq", "item_pos"))


def decode_valid_payments(messages: DataFrame) -> DataFrame:
    """Decode a message log and return its valid payments in the format that operators expect."""
    return with_log_position(get_accepted_payments(decode_items(messages)))


def decode_alarms(messages: DataFrame) -> DataFrame:
    """Decode each alarm message into one row, with type-specific fields as nullable columns.

    Split the result with `get_accepted_alarms` and `get_rejected_alarms`.
    """
    keys = [*_ALARM_KEYS, *_ALARM_LOCATION_KEYS.values()]
    parsed = strict_json.parse_object(strict_json.tag_strings(col("payload")), keys)
    alarms = messages.filter(col("topic") == schemas.ALARMS_TOPIC).select(
        "msg_seq", "payload", pushdown_barrier(parsed).alias("alarm")
    )
    alarm = col("alarm")
    coordinates = []
    for prefix, key in _ALARM_LOCATION_KEYS.items():
        location = strict_json.parse_object(get_member(alarm, key), ("lat", "lon"))
        for axis in ("lat", "lon"):
            coordinates.append(
                as_finite(get_member(location, axis)).alias(f"{prefix}_{axis}")
            )
    reason = (
        when(alarm.isNull(), "bad_message")
        .when(isnull("card_id"), "bad_card_id")
        .when(isnull("alarm_time"), "bad_alarm_time")
        .when(isnull("alarm_type"), "bad_alarm_type")
    )
    decoded = alarms.select("*", *_typed_members(alarm, _ALARM_KEYS), *coordinates)
    return decoded.withColumn("reason", reason).drop("alarm")


def get_accepted_alarms(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("reason").isNull()).drop("reason", "payload")


def get_rejected_alarms(decoded: DataFrame) -> DataFrame:
    rejected = decoded.filter(col("reason").isNotNull())
    return rejected.select("msg_seq", "reason", col("payload").alias("raw_text"))


def decode_profile_writes(messages: DataFrame) -> DataFrame:
    """Decode each profile message into one row.

    Invalid rows have a `reason` and can be selected with `get_rejected_items`.
    """
    parsed = strict_json.parse_object(
        strict_json.tag_strings(col("payload")), _PROFILE_KEYS
    )
    writes = messages.filter(col("topic") == schemas.PROFILES_TOPIC).select(
        "msg_seq",
        col("payload").alias("raw_text"),
        pushdown_barrier(parsed).alias("write"),
    )
    decoded = writes.select("*", *_typed_members(col("write"), _PROFILE_KEYS)).drop(
        "write"
    )
    is_invalid = isnull("card_id") | isnull("avg_value") | isnull("last_ts")
    return decoded.withColumns(
        {"item_pos": lit(0), "reason": when(is_invalid, "bad_profile")}
    )


def _repartition_for_parsing(messages: DataFrame) -> DataFrame:
    """Repartition batch input with fewer partitions than cores, since parsing dominates I/O."""
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    if messages.isStreaming or messages.rdd.getNumPartitions() >= parallelism:
        return messages
    return messages.repartition(parallelism, "msg_seq")


def _typed_members(parsed: Column, parsers: dict) -> list[Column]:
    return [
        parser(get_member(parsed, key)).alias(_KEY_TO_COLUMN.get(key, key))
        for key, parser in parsers.items()
    ]


def _typed_payment(parsed: Column) -> Column:
    return when(parsed.isNotNull(), struct(*_typed_members(parsed, _PAYMENT_KEYS)))


def _is_complete(payment: Column) -> Column:
    not_null_checks = [
        payment[_KEY_TO_COLUMN.get(key, key)].isNotNull()
        for key in _REQUIRED_PAYMENT_KEYS
    ]
    return least(*not_null_checks)
