"""Validate card applications and build profiles for the new cards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from cardwatch.operators.skew import salted_join

# A new card's initial standard deviation, as a fraction of its expected payment amount.
INITIAL_DEVIATION_SHARE = 0.2


def validate_applications(
    applications: DataFrame, users: DataFrame, cards: DataFrame | None = None
) -> DataFrame:
    """Deduplicate applications and add the user's last location and any rejection `reason`.

    `cards` contains the existing cards.
    """
    user_locations = users.select(
        "user_id", "last_lat", "last_lon", lit(True).alias("user_exists")
    )
    joined = salted_join(
        applications.distinct(), user_locations, "user_id", "left", "application_seq"
    )
    reason = when(isnull("card_id"), "no_card_id").when(
        isnull("user_exists"), "unknown_user"
    )
    if cards is not None:
        existing_cards = cards.select("card_id", lit(True).alias("card_exists"))
        joined = salted_join(
            joined, existing_cards, "card_id", "left", "application_seq"
        )
        reason = reason.when(col("card_exists"), "card_exists")
    return joined.select(
        *applications.columns, "last_lat", "last_lon", reason.alias("reason")
    )


def get_rejected_applications(validated_applications: DataFrame) -> DataFrame:
    return validated_applications.dropna(subset="reason").drop("last_lat", "last_lon")


def build_card_profiles(validated_applications: DataFrame) -> DataFrame:
    """Build a profile for each card from its latest accepted application."""
    accepted = validated_applications.filter(isnull("reason"))
    latest = max_by(struct(*accepted.columns), "application_seq").alias("latest")
    return (
        accepted.groupBy("card_id")
        .agg(latest)
        .select("latest.*")
        .select(
            "card_id",
            "user_id",
            "avg_value",
            (col("avg_value") * INITIAL_DEVIATION_SHARE).alias("std_dev"),
            "credit_limit",
            col("credit_limit").alias("available_limit"),
            "last_lat",
            "last_lon",
            col("opened_at").alias("last_ts"),
            lit(0).cast("bigint").alias("transaction_count"),
        )
    )
