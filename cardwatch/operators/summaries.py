"""Dashboard time series, histograms and maps computed from valid payments.

The aggregations also accept streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from cardwatch.functions import geo
from cardwatch.functions.labels import is_anomaly
from cardwatch.functions.numbers import floor_div
from cardwatch.functions.times import utc_date, utc_hour
from cardwatch.operators import running
from cardwatch.operators.timelines import Timelines
from cardwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Number of most recent payments, and of most recent alarms, that a dashboard retains per card.
DASHBOARD_POINTS = 10_000
# Payment columns that a dashboard retains.
POINT_FIELDS = ("ts", "value", "available_limit", "latitude", "longitude", "anomaly")
# The window slides by one minute, so this is also the number of windows containing each payment.
BUSY_WINDOW_MINUTES = 5

_HEAT_CELLS_PER_DEGREE = 10


def summarize_activity(payments: DataFrame, key: str = "card_id") -> DataFrame:
    """Compute counts, time span, hourly histogram, latest limit and map centre per key.

    Select only the columns you need; Spark prunes the rest. The centre is the arithmetic mean
    of the coordinates.
    """
    hour_counts = array(*(count_if(col("hour") == hour) for hour in range(24)))
    return (
        payments.withColumn("hour", utc_hour("ts"))
        .groupBy(key)
        .agg(
            count("*").alias("n_payments"),
            count_if(is_anomaly()).alias("n_anomalies"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by("available_limit", "seq").alias("last_limit"),
            hour_counts.alias("hour_counts"),
            avg("latitude").alias("centre_lat"),
            avg("longitude").alias("centre_lon"),
        )
        .withColumn("multi_day", spans_multiple_days())
    )


def spans_multiple_days() -> Column:
    """Check whether `first_ts` and `last_ts` have different UTC dates, so charts need dates."""
    return ~utc_date("first_ts").eqNullSafe(utc_date("last_ts"))


def compute_hourly_frequency(payments: DataFrame) -> DataFrame:
    """Count each card's payments per UTC hour of day, including hours with no payments."""
    bins = posexplode("hour_counts").alias("hour_of_day", "n_payments")
    return summarize_activity(payments).select("card_id", bins)


def compute_activity_span(payments: DataFrame) -> DataFrame:
    """Return each card's first and last timestamps, and axis bounds padded by 5% on each side."""
    first_micros = unix_micros("first_ts")
    last_micros = unix_micros("last_ts")
    padding = floor_div(last_micros - first_micros + 10, 20)
    return summarize_activity(payments).select(
        "card_id",
        "first_ts",
        "last_ts",
        timestamp_micros(first_micros - padding).alias("axis_start"),
        timestamp_micros(last_micros + padding).alias("axis_end"),
        "multi_day",
    )


def heat_map(payments: DataFrame, *keys: str) -> DataFrame:
    """Count payments and labelled anomalies per 0.1-degree grid cell, overall or per key."""
    return (
        payments.filter(geo.has_valid_coordinates())
        .groupBy(*keys, *geo.grid_cell(_HEAT_CELLS_PER_DEGREE))
        .agg(
            count("*").alias("n_payments"),
            count_if(is_anomaly()).alias("n_anomalies"),
            F.max("ts").alias("last_ts"),
        )
    )


def daily_spend(payments: DataFrame) -> DataFrame:
    """Compute each card's total spend, total refunds and closing limit per UTC date."""
    zero = lit(0.0)
    return payments.groupBy("card_id", utc_date("ts").alias("payment_date")).agg(
        count("*").alias("n_payments"),
        F.sum(greatest(col("value"), zero)).alias("spent"),
        F.sum(greatest(zero - col("value"), zero)).alias("refunded"),
        max_by("available_limit", struct("ts", "seq")).alias("closing_limit"),
    )


def find_busy_windows(
    payments: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find five-minute windows, sliding by one minute, in which a card has multiple payments."""
    window = F.window("ts", f"{BUSY_WINDOW_MINUTES} minutes", "1 minute")
    window_stats = payments.groupBy("card_id", window).agg(
        count("*").alias("n_payments"),
        count_if(col("value") < limits.pin_value).alias("n_low"),
        F.max("value").alias("max_value"),
    )
    return window_stats.filter(col("n_payments") > 1).select(
        "card_id",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "n_payments",
        "n_low",
        "max_value",
    )


def label_marker_columns() -> dict[str, Column]:
    """Build the `series`, `flag` and `note` chart columns from the producer's anomaly labels."""
    return {
        "series": when(is_anomaly(), "anomaly").otherwise("normal"),
        "flag": is_anomaly().cast("int"),
        "note": when(is_anomaly(), col("anomaly_type")),
    }


def build_card_series(payments: DataFrame) -> DataFrame:
    """Build chart points, numbered in arrival order per card and within each card's series."""
    marker_cols = label_marker_columns()
    points = payments.withColumns(marker_cols).select(
        "seq", "card_id", "ts", "value", "available_limit", *marker_cols
    )
    with_counts = Timelines.of(points, "card_id").scan(
        {"n_earlier": running.count(), "n_flagged": running.total(col("flag"))}
    )
    n_flagged = zeroifnull("n_flagged")
    series_index = when(col("flag") == 1, n_flagged).otherwise(
        col("n_earlier") - n_flagged
    )
    return with_counts.rows.select(
        *points.columns,
        (col("n_earlier") + 1).alias("point_no"),
        (series_index + 1).alias("series_point_no"),
    )


def get_latest_rows(
    timelines: Timelines, max_rows: int = DASHBOARD_POINTS
) -> DataFrame:
    """Return the last `max_rows` rows of each timeline, ranked by `recency` (1 is the latest)."""
    with_counts = timelines.scan_backward({"n_later": running.count()}).rows
    latest_rows = with_counts.filter(col("n_later") < max_rows)
    return latest_rows.withColumn("recency", (col("n_later") + 1).cast("int"))


def summarize_users(
    users: DataFrame, user_cards: DataFrame, card_activity: DataFrame
) -> DataFrame:
    """Aggregate the per-card output of `summarize_activity` over each user's listed cards."""
    n_payments = col("n_payments")
    user_activity = (
        user_cards.join(card_activity, "card_id", "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_cards"),
            F.sum(n_payments).alias("n_payments"),
            F.sum("n_anomalies").alias("n_anomalies"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            (F.sum(col("centre_lat") * n_payments) / F.sum(n_payments)).alias(
                "centre_lat"
            ),
            (F.sum(col("centre_lon") * n_payments) / F.sum(n_payments)).alias(
                "centre_lon"
            ),
        )
    )
    count_cols = ["n_cards", "n_payments", "n_anomalies"]
    all_users = (
        users.select("user_id")
        .join(user_activity, "user_id", "left")
        .fillna(0, count_cols)
    )
    return all_users.select(
        "user_id",
        *count_cols,
        "first_ts",
        "last_ts",
        spans_multiple_days().alias("multi_day"),
        "centre_lat",
        "centre_lon",
    )
