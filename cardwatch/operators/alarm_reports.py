"""Alarm triage reports for analysts. Alarm types are compared without normalization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    flatten,
    lag,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    unix_date,
    xxhash64,
    zeroifnull,
)

from cardwatch.functions.times import SECOND, period_number, seconds_between, utc_date


def build_daily_report(alarms: DataFrame, payments: DataFrame) -> DataFrame:
    """Count alarms by UTC date and type, with the rate per 1,000 payments and prior-week mean."""
    daily = alarms.groupBy(
        utc_date("alarm_time").alias("alarm_date"), "alarm_type"
    ).agg(count("*").alias("n_alarms"), count_distinct("card_id").alias("n_cards"))
    daily_payments = payments.groupBy(utc_date("ts").alias("alarm_date"))
    daily_payments = daily_payments.agg(count("*").alias("n_payments"))
    date_window = Window.partitionBy("alarm_type").orderBy(unix_date("alarm_date"))
    prior_week_total = F.sum("n_alarms").over(date_window.rangeBetween(-7, -1))
    return daily.join(daily_payments, "alarm_date", "left").withColumns(
        {
            "n_payments": zeroifnull("n_payments"),
            "per_thousand": 1000 * col("n_alarms") / col("n_payments"),
            "prior_week_mean": coalesce(prior_week_total, lit(0)) / 7,
        }
    )


def sessionize_alarms(alarms: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Group each card's alarms into sessions, split at gaps longer than `gap_seconds`.

    Alarms in one time bucket of that length always share a session. They are pre-aggregated, so
    the per-card window processes one row per bucket regardless of alarm volume.
    """
    buckets = alarms.groupBy(
        "card_id", period_number("alarm_time", gap_seconds * SECOND).alias("period")
    ).agg(
        F.min(struct("alarm_time", "alarm_seq", "alarm_type")).alias("first"),
        F.max("alarm_time").alias("ended_at"),
        count("*").alias("n_alarms"),
        collect_set("alarm_type").alias("types"),
    )
    card_window = Window.partitionBy("card_id").orderBy("period")
    gap = seconds_between(lag("ended_at").over(card_window), "first.alarm_time")
    return (
        buckets.withColumn("follows_pause", gap > gap_seconds)
        .withColumn("incident", count_if("follows_pause").over(card_window))
        .groupBy("card_id", "incident")
        .agg(
            F.min("first.alarm_time").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_alarms").alias("n_alarms"),
            F.min("first")["alarm_type"].alias("first_type"),
            sort_array(array_distinct(flatten(collect_set("types")))).alias(
                "alarm_types"
            ),
        )
        .drop("incident")
    )


def get_top_cards(alarms: DataFrame, cards: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's top cards and their owners, by distinct alarm types, then alarm count."""
    daily = alarms.groupBy(utc_date("alarm_time").alias("alarm_date"), "card_id").agg(
        count_distinct("alarm_type").alias("n_types"), count("*").alias("n_alarms")
    )
    rank_window = Window.partitionBy("alarm_date").orderBy(
        desc("n_types"), desc("n_alarms"), "card_id"
    )
    return (
        daily.withColumn("review_rank", row_number().over(rank_window))
        .filter(col("review_rank") <= per_day)
        .join(cards, "card_id", "left")
        .select(
            "alarm_date", "review_rank", "card_id", "user_id", "n_types", "n_alarms"
        )
    )


def sample_for_review(
    alarms: DataFrame, per_type: int = 100, seed: int = 0
) -> DataFrame:
    """Take a deterministic uniform sample per alarm type; `weight` scales it to the population.

    Spark applies the rank limit in each task before the shuffle, so frequent types cause no skew.
    """
    sample_window = Window.partitionBy("alarm_type").orderBy(
        xxhash64(lit(seed), "alarm_seq"), "alarm_seq"
    )
    type_counts = alarms.groupBy("alarm_type").agg(count("*").alias("n_of_type"))
    weight = col("n_of_type") / least("n_of_type", lit(per_type))
    return (
        alarms.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= per_type)
        .join(type_counts, "alarm_type")
        .select(*alarms.columns, "n_of_type", weight.alias("weight"))
    )
