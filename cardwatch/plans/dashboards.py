"""Queries for analysts' card and user dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cardwatch.jobs.user_dashboards import write_user_dashboards
from cardwatch.operators import matching, summaries, watchlist
from cardwatch.operators.profiles import explode_user_cards
from cardwatch.operators.timelines import Timelines
from cardwatch.plans import rules
from cardwatch.plans.data_folder import DataFolder
from cardwatch.sources import profile_hashes
from cardwatch.sources.folders import checkpointed
from cardwatch.streaming.dashboards import keep_alarm_dashboards, keep_label_dashboards


def card_dashboard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log into label-based card dashboards and return their summaries."""
    data = DataFolder(spark, data_dir)
    cards = profile_hashes.card_profiles(data.table("profile_store"))
    live_table = keep_label_dashboards(
        data.stream("topic_messages"), cards, data.new_job("dashboards")
    )
    return live_table.final().drop("multi_day")


def card_dashboard_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log into alarm-based card dashboards and return their timelines."""
    data = DataFolder(spark, data_dir)
    cards = profile_hashes.card_profiles(data.table("profile_store"))
    live_table = keep_alarm_dashboards(
        data.stream("topic_messages"), cards, data.new_job("dashboards")
    )
    return live_table.final().drop("slot")


def user_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log into label-based user dashboards and return their summaries."""
    data = DataFolder(spark, data_dir)
    users = profile_hashes.user_profiles(data.table("profile_store"))
    return write_user_dashboards(
        data.table("topic_messages"), users, data.new_output("dashboards")
    )


def user_dashboard_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log into alarm-based user dashboards and return each user's card timelines."""
    data = DataFolder(spark, data_dir)
    user_cards = explode_user_cards(
        profile_hashes.user_profiles(data.table("profile_store"))
    )
    live_table = keep_alarm_dashboards(
        data.stream("topic_messages"), user_cards, data.new_job("dashboards")
    )
    timelines = live_table.final().drop("slot")
    return timelines.join(user_cards, "card_id").select("user_id", *timelines.columns)


def resolve_watch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each card or user watch request and resolve it to card IDs."""
    data = DataFolder(spark, data_dir)
    return watchlist.resolve_requests(
        data.table("watch_requests"), data.cards(), data.users()
    )


def card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments and alarms for watched cards."""
    data = DataFolder(spark, data_dir)
    requests = data.table("watch_requests")
    return watchlist.get_watched_card_events(
        requests, data.valid_payments(), data.delivered_alarms()
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made with the cards in each user's profile."""
    data = DataFolder(spark, data_dir)
    return watchlist.get_user_payments(data.users(), data.valid_payments())


def labelled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments labelled anomalous by the producer."""
    anomalies = DataFolder(spark, data_dir).valid_payments().filter("anomaly")
    return anomalies.select(
        "seq",
        "card_id",
        "ts",
        "value",
        "available_limit",
        "latitude",
        "longitude",
        "anomaly_type",
    )


def card_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's amounts, limits and anomaly flags as indexed chart points."""
    return summaries.build_card_series(DataFolder(spark, data_dir).valid_payments())


def match_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment with its matching external alarms."""
    data = DataFolder(spark, data_dir)
    return matching.build_alarm_timeline(data.valid_payments(), data.delivered_alarms())


def alarm_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment with alarms from the ten built-in rules, matched on card and time."""
    alarms = rules.all_alarms(spark, data_dir).select(
        struct("seq", "alarm_type").alias("alarm_seq"),
        "card_id",
        "alarm_time",
        "alarm_type",
    )
    payments = DataFolder(spark, data_dir).valid_payments()
    return matching.build_alarm_timeline(payments, checkpointed(alarms))


def unmatched_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return external alarms with no matching payment."""
    data = DataFolder(spark, data_dir)
    return matching.unmatched_alarms(data.delivered_alarms(), data.valid_payments())


def recent_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's last 10,000 payments by arrival order (the dashboard retention limit)."""
    card_timelines = Timelines.of(
        DataFolder(spark, data_dir).valid_payments(), "card_id"
    )
    latest_payments = summaries.get_latest_rows(card_timelines)
    return latest_payments.select(
        "seq", "card_id", "recency", "ts", "value", "available_limit"
    )


def hourly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each card's payments for each of the 24 UTC hours of the day."""
    return summaries.compute_hourly_frequency(
        DataFolder(spark, data_dir).valid_payments()
    )


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's activity time range and chart bounds."""
    return summaries.compute_activity_span(DataFolder(spark, data_dir).valid_payments())


def location_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each card's payment coordinates, used to centre its map."""
    activity = summaries.summarize_activity(
        DataFolder(spark, data_dir).valid_payments()
    )
    return activity.select("card_id", "n_payments", "centre_lat", "centre_lon")


def location_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each card's payments per heat-map cell."""
    cells = summaries.heat_map(DataFolder(spark, data_dir).valid_payments(), "card_id")
    return cells.select("card_id", "cell_lat", "cell_lon", "n_payments")
