"""Referential integrity and consistency checks for payments and profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from cardwatch.operators import running
from cardwatch.operators.profiles import explode_user_cards
from cardwatch.operators.timelines import Timelines
from cardwatch.operators.validation import PAYMENT_FIELDS

# Maximum combined rounding error of two limits and an amount, each reported to the cent.
_LIMIT_TOLERANCE = 0.015


def find_unknown_entities(
    payments: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Return cards and users that are referenced by payments but have no profile."""

    def find_missing_profiles(kind: str, profiles: DataFrame) -> DataFrame:
        key = f"{kind}_id"
        entities = payments.dropna(subset=key).groupBy(key)
        entities = entities.agg(
            count("*").alias("n_payments"), F.min("seq").alias("first_seq")
        )
        return entities.join(profiles, key, "anti").select(
            lit(kind).alias("kind"),
            col(key).alias("entity_id"),
            "n_payments",
            "first_seq",
        )

    return find_missing_profiles("card", cards).union(
        find_missing_profiles("user", users)
    )


def find_ownership_conflicts(
    payments: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Return (card, user) pairs from any source that are not confirmed by both profiles."""

    def tag_pairs(pairs: DataFrame, source: str) -> DataFrame:
        return pairs.select("card_id", "user_id", lit(source).alias("source")).dropna()

    source = col("source")
    return (
        tag_pairs(cards, "owner")
        .union(tag_pairs(explode_user_cards(users), "list"))
        .union(tag_pairs(payments, "payment"))
        .groupBy("card_id", "user_id")
        .agg(
            bool_or(source == "owner").alias("is_owner"),
            bool_or(source == "list").alias("is_listed"),
            count_if(source == "payment").alias("n_payments"),
        )
        .filter(~(col("is_owner") & col("is_listed")))
    )


def find_limit_discrepancies(payments: DataFrame) -> DataFrame:
    """Return payments whose available limit differs from the previous limit minus the amount.

    Payments are deduplicated and ordered by event time to match the card issuer's view.
    """
    deduped = payments.groupBy(*PAYMENT_FIELDS).agg(F.min("seq").alias("seq"))
    cards = Timelines.of(
        deduped.withColumn("moment", struct("ts", "seq")), "card_id", "moment"
    )
    pairs = cards.scan({"previous": running.previous("seq", "available_limit")}).rows
    previous_limit = col("previous.available_limit")
    limit_diffs = pairs.select(
        "seq",
        "card_id",
        "ts",
        "value",
        "available_limit",
        col("previous.seq").alias("previous_seq"),
        previous_limit.alias("previous_limit"),
        (col("available_limit") - previous_limit + col("value")).alias("unexplained"),
    )
    return limit_diffs.filter(F.abs("unexplained") > _LIMIT_TOLERANCE)
