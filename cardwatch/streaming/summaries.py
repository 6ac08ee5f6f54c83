"""Summary tables, updated incrementally as payments arrive.

These use Spark's built-in streaming aggregations, which partially aggregate before the shuffle.
No watermark is set by default, so a payment updates its summary row however late it arrives.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cardwatch.operators import summaries
from cardwatch.operators.validation import valid_payments
from cardwatch.streaming.runner import LiveTable, StreamJob
from cardwatch.streaming.sinks import KeyedTable


def keep_card_activity(payments: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain each card's payment count, time span, hourly histogram and map centre."""

    def aggregate_activity(valid_df: DataFrame) -> DataFrame:
        return summaries.summarize_activity(valid_df).select(
            "card_id",
            "n_payments",
            "first_ts",
            "last_ts",
            "multi_day",
            "hour_counts",
            "centre_lat",
            "centre_lon",
        )

    return _maintain_summary_table(
        payments, aggregate_activity, "card_activity", ["card_id"], job
    )


def keep_heat_map(payments: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain counts of payments and labelled anomalies per map cell, across all cards."""
    return _maintain_summary_table(
        payments, summaries.heat_map, "heat_map", ["cell_lat", "cell_lon"], job
    )


def keep_daily_spend(payments: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain each card's daily spending, refunds and closing limit."""
    keys = ["card_id", "payment_date"]
    return _maintain_summary_table(
        payments, summaries.daily_spend, "daily_spend", keys, job
    )


def keep_busy_windows(
    payments: DataFrame, job: StreamJob, max_lateness: str | None = None
) -> LiveTable:
    """Maintain the five-minute sliding windows in which a card has more than one payment.

    By default windows never expire, so state grows without bound. If lateness has a known upper
    bound, such as "10 days", pass it as `max_lateness` to set a watermark and evict older state.
    """

    def aggregate_windows(valid_df: DataFrame) -> DataFrame:
        if max_lateness is not None:
            valid_df = valid_df.withWatermark("ts", max_lateness)
        return summaries.find_busy_windows(valid_df)

    keys = ["card_id", "window_start"]
    windows_per_payment = summaries.BUSY_WINDOW_MINUTES
    return _maintain_summary_table(
        payments, aggregate_windows, "busy_windows", keys, job, windows_per_payment
    )


def _maintain_summary_table(
    payments: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table_name: str,
    keys: Sequence[str],
    job: StreamJob,
    groups_per_payment: int = 1,
) -> LiveTable:
    table = KeyedTable(payments.sparkSession, f"{job.output}/{table_name}", keys)
    query = job.start_aggregation(
        valid_payments(payments),
        aggregate,
        lambda batch: table.upsert(batch.rows, batch.id),
        groups_per_payment,
    )
    return LiveTable(query, table.read)
