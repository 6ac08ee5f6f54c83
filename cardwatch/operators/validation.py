"""Required-field validation for payments and external alarms."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from cardwatch.functions.numbers import is_finite

# Required payment fields, excluding the arrival sequence number and labels.
PAYMENT_FIELDS = (
    "ts",
    "value",
    "card_id",
    "user_id",
    "available_limit",
    "latitude",
    "longitude",
)
_DOUBLE_FIELDS = frozenset({"value", "available_limit", "latitude", "longitude"})


def valid_payments(payments: DataFrame) -> DataFrame:
    """Drop payments with a null, NaN or infinite required field; labels are optional."""
    return payments.filter(reduce(and_, map(_is_valid_field, PAYMENT_FIELDS)))


def find_invalid_payments(payments: DataFrame) -> DataFrame:
    """Return the rows rejected by `valid_payments`, listing invalid fields in `bad_fields`."""
    invalid_fields = [
        when(~_is_valid_field(name), lit(name)) for name in PAYMENT_FIELDS
    ]
    annotated = payments.withColumn("bad_fields", concat_ws(",", *invalid_fields))
    return annotated.filter(col("bad_fields") != "")


def filter_complete_alarms(feed: DataFrame) -> DataFrame:
    """Keep external alarms with a non-null sequence number, card, time and type."""
    return feed.select("alarm_seq", "card_id", "alarm_time", "alarm_type").dropna()


def delivered_alarms(feed: DataFrame) -> DataFrame:
    """Return complete alarms, deduplicated across redeliveries."""
    return filter_complete_alarms(feed).distinct()


def _is_valid_field(name: str) -> Column:
    field = col(name)
    return (
        field.isNotNull() & is_finite(field)
        if name in _DOUBLE_FIELDS
        else field.isNotNull()
    )
