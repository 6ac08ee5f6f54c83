"""Amount quantiles, active card counts and heavy hitters, computed with mergeable aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)

from cardwatch.functions.times import utc_date

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# 2**14 registers give a standard error below 1%.
_SKETCH_BITS = 14


def estimate_value_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount for each card."""
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return payments.groupBy("card_id").agg(
        count("*").alias("n_payments"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )


def estimate_active_cards(payments: DataFrame) -> DataFrame:
    """Estimate distinct cards per UTC date, and cards and users over a trailing 30-day window.

    Payments are aggregated once into daily HLL sketches; only those are exploded across 30 days.
    """
    daily_sketches = payments.groupBy(utc_date("ts").alias("day")).agg(
        count("*").alias("n_payments"),
        hll_sketch_agg("card_id", _SKETCH_BITS).alias("cards"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
    )
    is_same_day = col("age") == 0

    def estimate_distinct(sketch: Column | str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(29))))
        .groupBy(date_add("day", col("age")).alias("payment_date"))
        .agg(
            F.max(when(is_same_day, col("n_payments"))).alias("n_payments"),
            estimate_distinct(when(is_same_day, col("cards"))).alias("cards_day"),
            estimate_distinct("cards").alias("cards_30d"),
            estimate_distinct("users").alias("users_30d"),
        )
        .dropna(subset="n_payments")
    )


def find_busiest_cards(payments: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the cards that account for at least `1 / share_denominator` of all payments.

    Partial aggregation within each task makes exact counts about as cheap as a sketch.
    """
    card_counts = payments.groupBy("card_id").agg(count("*").alias("est_payments"))
    total = card_counts.select(F.sum("est_payments")).scalar()
    with_total = card_counts.withColumn("n_total", total)
    return with_total.filter(col("est_payments") * share_denominator >= col("n_total"))
