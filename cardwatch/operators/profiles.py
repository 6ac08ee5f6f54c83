"""Query card and user profiles and update them from payments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    sort_array,
    stddev_samp,
    struct,
    try_add,
    try_divide,
    unix_micros,
    zeroifnull,
)

from cardwatch.functions.labels import is_anomaly
from cardwatch.functions.numbers import finite_or_null, is_finite
from cardwatch.functions.times import DAY, epoch
from cardwatch.operators.skew import salted_join


def explode_user_cards(users: DataFrame) -> DataFrame:
    """Return one (`user_id`, `card_id`) row per distinct card in each user's `cards` array."""
    card_ids = array_distinct(array_compact("cards"))
    return users.select("user_id", explode(card_ids).alias("card_id"))


def with_owned_cards(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Add `owned`, the ids of the cards that reference each user, in ascending order."""
    cards_by_user = cards.join(users, "user_id", "semi").groupBy("user_id")
    cards_by_user = cards_by_user.agg(
        sort_array(collect_list("card_id")).alias("owned")
    )
    return users.join(cards_by_user, "user_id", "left").withColumn(
        "owned", coalesce("owned", array())
    )


def profile_counts(cards: DataFrame, users: DataFrame) -> DataFrame:
    """Return a single row with `card_count` and `user_count`."""
    profiles = cards.select(lit(True).alias("is_card")).union(users.select(lit(False)))
    return profiles.agg(
        count_if("is_card").alias("card_count"),
        count_if(~col("is_card")).alias("user_count"),
    )


def with_profile(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Enrich each payment with `has_profile` and its card's stored `avg_value` and `last_ts`."""
    profiles = cards.select(
        "card_id", lit(True).alias("has_profile"), "avg_value", "last_ts"
    )
    return salted_join(payments, profiles, "card_id", "left").fillna(
        {"has_profile": False}
    )


def apply_payments_to_profiles(cards: DataFrame, payments: DataFrame) -> DataFrame:
    """Update each card's timestamp, location and limit from its last payment by arrival order.

    `transaction_count` is incremented by the card's number of payments.
    """
    column_mapping = {
        "last_ts": "ts",
        "last_lat": "latitude",
        "last_lon": "longitude",
        "available_limit": "available_limit",
    }
    last_arrivals = payments.groupBy("card_id").agg(
        count("*").alias("n_new"),
        *(
            max_by(source, "seq").alias(f"new_{name}")
            for name, source in column_mapping.items()
        ),
    )
    updates = {name: coalesce(f"new_{name}", name) for name in column_mapping} | {
        "transaction_count": try_add(
            zeroifnull("transaction_count"), zeroifnull("n_new")
        )
    }
    return (
        cards.join(last_arrivals, "card_id", "left")
        .withColumns(updates)
        .select(cards.columns)
    )


def update_profiles_from_state(cards: DataFrame, card_state: DataFrame) -> DataFrame:
    """Return updated profiles for the cards in a run's state.

    `avg_value` is set to the latest window mean, and `last_ts` to the time of the card's first
    payment in the run. A card without a profile gets one with only those two fields populated.
    """
    joined = card_state.select("card_id", "baseline", "first_ts").join(
        cards, "card_id", "left"
    )
    updates = {
        "avg_value": coalesce("baseline", "avg_value"),
        "last_ts": col("first_ts"),
    }
    return joined.withColumns(updates).select(cards.columns)


def filter_spendable_cards(cards: DataFrame) -> DataFrame:
    """Return the cards with a finite, non-negative available limit."""
    limit = col("available_limit")
    return cards.filter(is_finite(limit) & (limit >= 0)).select(
        "card_id", "user_id", limit
    )


def filter_dormant_cards(
    cards: DataFrame, as_of: datetime, min_idle_days: float = 30
) -> DataFrame:
    """Return cards idle for at least `min_idle_days`, measured from the epoch if never used."""
    idle_micros = unix_micros(lit(as_of)) - unix_micros(coalesce("last_ts", epoch()))
    idle_cards = cards.select(
        "card_id", "user_id", "last_ts", (idle_micros / DAY).alias("idle_days")
    )
    return idle_cards.filter(col("idle_days") >= min_idle_days)


def user_last_activity(
    users: DataFrame, cards: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the timestamp, location and card of each user's latest activity by event time.

    Ties are broken by preferring profiles over payments, then the lower card id among profiles
    or the earlier arrival among payments.
    """
    zero = lit(0.0)
    profile_rows = cards.dropna(subset="user_id").select(
        "user_id",
        coalesce("last_ts", epoch()).alias("last_ts"),
        coalesce("last_lat", zero).alias("last_lat"),
        coalesce("last_lon", zero).alias("last_lon"),
        "card_id",
        lit(None).alias("seq"),
    )
    payment_rows = payments.select(
        "user_id", "ts", "latitude", "longitude", "card_id", "seq"
    )
    default_rows = users.select("user_id", epoch(), zero, zero, lit(None), lit(None))
    # Nulls sort first, which puts profiles before payments.
    sort_key = struct(isnull("card_id"), -unix_micros("last_ts"), "seq", "card_id")
    latest = min_by(struct("last_ts", "last_lat", "last_lon", "card_id"), sort_key)
    latest_by_user = (
        profile_rows.union(payment_rows)
        .union(default_rows)
        .groupBy("user_id")
        .agg(latest.alias("latest"))
    )
    return latest_by_user.select("user_id", "latest.*")


def refit_profiles(cards: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each card's payment mean, standard deviation and drift from the stored mean.

    Negative payments and labelled anomalies are excluded. The stored `last_ts` is kept so that the
    result can seed detection in place of the profiles.
    """
    card_stats = (
        payments.filter((col("value") >= 0) & ~is_anomaly())
        .groupBy("card_id")
        .agg(
            count("*").alias("n_payments"),
            avg("value").alias("avg_value"),
            stddev_samp("value").alias("std_dev"),
        )
        .filter(col("n_payments") >= 2)
    )
    stored_avg = finite_or_null(col("avg_value")).alias("stored_avg")
    joined = card_stats.join(
        cards.select("card_id", "last_ts", stored_avg), "card_id", "left"
    )
    return joined.withColumn("drift_ratio", try_divide("avg_value", "stored_avg"))
