"""Reports on alarms, payment traffic and locations."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import (
    alarm_reports,
    audits,
    homes,
    shared_spots,
    towns,
    traffic,
    velocity,
)
from cardwatch.plans.data_folder import DataFolder


def alarm_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count external alarms by day and type, relative to daily traffic and the previous week."""
    data = DataFolder(spark, data_dir)
    return alarm_reports.build_daily_report(
        data.delivered_alarms(), data.valid_payments()
    )


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's alarms into one incident per burst."""
    return alarm_reports.sessionize_alarms(
        DataFolder(spark, data_dir).delivered_alarms()
    )


def top_alarmed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten cards by alarm activity, with their owners."""
    data = DataFolder(spark, data_dir)
    return alarm_reports.get_top_cards(data.delivered_alarms(), data.cards())


def alarm_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 alarms per type for manual review."""
    return alarm_reports.sample_for_review(
        DataFolder(spark, data_dir).delivered_alarms()
    )


def limit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card limit discrepancies that suggest lost messages, altered amounts or repayments."""
    return audits.find_limit_discrepancies(DataFolder(spark, data_dir).valid_payments())


def payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time velocity features for each payment from its card's recent activity."""
    return velocity.compute_velocity_features(
        DataFolder(spark, data_dir).valid_payments()
    )


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each card's amounts, for per-card thresholds."""
    return traffic.estimate_value_quantiles(
        DataFolder(spark, data_dir).valid_payments()
    )


def active_cards_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active card and user counts per day and over a trailing 30-day window."""
    return traffic.estimate_active_cards(DataFolder(spark, data_dir).valid_payments())


def busiest_cards_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cards that account for at least 0.1% of all payments."""
    return traffic.find_busiest_cards(DataFolder(spark, data_dir).valid_payments())


def town_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments and the anomaly rate within 50 km of each town."""
    data = DataFolder(spark, data_dir)
    return towns.summarize_town_activity(data.valid_payments(), data.table("towns"))


def home_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's home as the location that minimizes distance to their payments."""
    return homes.estimate_home_locations(DataFolder(spark, data_dir).valid_payments())


def linked_card_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected fraud rings: cards linked by anomalies in the same location and hour."""
    return shared_spots.find_card_rings(DataFolder(spark, data_dir).valid_payments())


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of high-traffic grid cells, with payment and anomaly totals."""
    return shared_spots.find_hotspot_regions(
        DataFolder(spark, data_dir).valid_payments()
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from cards with labelled anomalies to cards used at the same locations."""
    return shared_spots.propagate_risk(DataFolder(spark, data_dir).valid_payments())
