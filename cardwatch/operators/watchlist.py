"""Resolve analysts' watch requests and select activity for watched cards and users."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from cardwatch.operators.profiles import explode_user_cards
from cardwatch.operators.skew import salted_join

LABEL_VIEW = 1
ALARM_VIEW = 2


def resolve_requests(
    requests: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Validate each watch request and return its `status`, resolved `cards` and `view_mode`."""
    known_cards = cards.select("card_id", lit(True).alias("card_exists"))
    known_users = users.select(
        "user_id",
        lit(True).alias("user_exists"),
        sort_array(array_distinct(array_compact("cards"))).alias("listed"),
    )
    has_card_id = isnotnull("card_id")
    has_user_id = isnotnull("user_id")
    status = (
        when(has_card_id == has_user_id, "invalid")
        .when(has_card_id & isnull("card_exists"), "unknown_card")
        .when(has_user_id & isnull("user_exists"), "unknown_user")
        .when(has_user_id & isnull("listed"), "no_card_list")
        .otherwise("ok")
    )
    watched_cards = when(
        status == "ok", coalesce("listed", array("card_id"))
    ).otherwise(array())
    joined = salted_join(requests, known_cards, "card_id", "left", "request_id")
    joined = salted_join(joined, known_users, "user_id", "left", "request_id")
    return joined.select(
        "request_id",
        status.alias("status"),
        watched_cards.alias("cards"),
        when(col("use_alarms"), ALARM_VIEW).otherwise(LABEL_VIEW).alias("view_mode"),
    )


def get_watched_card_events(
    requests: DataFrame, payments: DataFrame, alarms: DataFrame
) -> DataFrame:
    """Return each watched card's payments, plus its alarms if any request sets `use_alarms`."""
    watched_cards = (
        requests.filter(isnull("user_id"))
        .groupBy("card_id")
        .agg(bool_or("use_alarms").alias("use_alarms"))
    )
    payment_events = salted_join(payments, watched_cards, "card_id", "semi").select(
        lit("payment").alias("event_kind"),
        col("seq").alias("event_seq"),
        "card_id",
        col("ts").alias("event_time"),
        col("anomaly_type").alias("event_type"),
        "value",
    )
    alarm_events = salted_join(
        alarms, watched_cards.filter("use_alarms"), "card_id", "semi", "alarm_seq"
    )
    return payment_events.union(
        alarm_events.select(
            lit("alarm"), "alarm_seq", "card_id", "alarm_time", "alarm_type", lit(None)
        )
    )


def get_user_payments(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Return payments for the cards in each user's profile, ignoring the payment's `user_id`."""
    card_payments = payments.select("seq", "card_id", "ts", "value")
    return salted_join(card_payments, explode_user_cards(users), "card_id").select(
        "user_id", *card_payments.columns
    )
