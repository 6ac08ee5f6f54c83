"""Queries that run the streaming jobs over a data folder."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from cardwatch import schemas
from cardwatch.operators.card_history import seconds_since_previous
from cardwatch.operators.detection import EMPTY_STATE, Detector, DetectorState
from cardwatch.plans import profiles
from cardwatch.plans.data_folder import DataFolder
from cardwatch.sources import profile_hashes
from cardwatch.streaming import (
    detection,
    intake,
    matching,
    profile_updates,
    summaries,
    user_maps,
)
from cardwatch.streaming.runner import LiveTable, StreamJob

_ALARM_BASE_COLUMNS = ("seq", "alarm_type", "card_id", "alarm_time")


def detect_alarms_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full detection job, initialized from the profile store, and return JSON alarms."""
    data = DataFolder(spark, data_dir)
    cards = profile_hashes.card_profiles(data.table("profile_store"))
    job = data.new_job("detection")
    return detection.detect_in_messages(
        data.stream("topic_messages"), cards, job
    ).final()


def detect_with_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming detection on the broker log, (re)initializing state from profile messages."""
    data = DataFolder(spark, data_dir)
    cards = profile_hashes.card_profiles(data.table("profile_store"))
    log, messages = data.merged_log()
    alarms = profile_updates.detect_with_updates(
        messages, cards, data.new_job("detection")
    ).final()
    average = from_json("message", "average DOUBLE")["average"].alias("average")
    with_record_id = alarms.join(log.select("msg_seq", "record_id"), "msg_seq")
    return with_record_id.select(
        "record_id", "item_pos", "card_id", "alarm_type", "alarm_time", average
    )


def restart_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold-start streaming detection from the profiles updated by the archive run."""
    data = DataFolder(spark, data_dir)
    updated_profiles = profiles.profile_writeback(spark, data_dir)
    job = data.new_job("detection")
    live_table = detection.detect_in_messages(
        data.stream("topic_messages"), updated_profiles, job
    )
    return live_table.final().drop("message")


def backfill_then_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start streaming detection with the full detector state backfilled from the archive."""
    data = DataFolder(spark, data_dir)
    job = data.new_job("detection")
    detection.bootstrap_state_from_archive(
        data.table("payments"), data.cards(), job.restart
    )
    live_table = detection.detect_in_messages(
        data.stream("topic_messages"), data.cards(), job
    )
    return live_table.final().drop("message")


def stream_all_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all ten rules to a stream of typed payments, returning alarm details as columns."""
    data = DataFolder(spark, data_dir)
    return _detect_in_payments(data, Detector.of(), data.rule_memory())


def stream_threshold_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stateless streaming rules for negative or very high amounts and exhausted limits."""
    alarms = _detect_in_payments(
        DataFolder(spark, data_dir), Detector.of(schemas.THRESHOLD_ALARMS)
    )
    return alarms.select(*_ALARM_BASE_COLUMNS, "value", "card_limit")


def stream_pair_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alarms from the three consecutive-payment rules, with details of both payments."""
    pair_details = {
        "previous_transaction_time": col("previous.ts"),
        "elapsed_sec": seconds_since_previous(),
        "current_value": col("value"),
        "previous_value": col("previous.value"),
    }
    rules = {
        alarm_type: replace(rule, details={**rule.details, **pair_details})
        for alarm_type, rule in Detector.of(schemas.PAIR_ALARMS).card_rules.items()
    }
    alarms = _detect_in_payments(DataFolder(spark, data_dir), Detector(rules))
    return alarms.select(
        *_ALARM_BASE_COLUMNS, *pair_details, "distance_km", "estimated_speed_kmh"
    )


def stream_many_no_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alarms for frequent small payments as each card's block of ten payments completes."""
    detector = Detector.of([schemas.MANY_NO_PIN])
    return _detect_in_payments(DataFolder(spark, data_dir), detector).drop(
        "payment_seq"
    )


def stream_ten_times_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alarms for amounts ten times the baseline, seeded with each card's stored average."""
    data = DataFolder(spark, data_dir)
    return _detect_in_payments(
        data, Detector.of([schemas.TEN_TIMES_AVERAGE]), data.rule_memory()
    )


def stream_dormant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alarms for bursts on dormant cards, seeded with each card's stored last-use time."""
    data = DataFolder(spark, data_dir)
    detector = Detector.of([schemas.DORMANT_CARD_ACTIVITY])
    return _detect_in_payments(data, detector, data.rule_memory()).drop("payment_seq")


def stream_multi_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alarms for cards of the same user that are used in distant locations."""
    detector = Detector.of([schemas.MULTI_CARD_DISTANCE])
    return _detect_in_payments(DataFolder(spark, data_dir), detector).drop(
        "payment_seq"
    )


def stream_match_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each external alarm to its payment as both streams arrive."""
    data = DataFolder(spark, data_dir)
    payments = data.stream("payments")
    feed = data.stream("alarm_feed")
    return matching.match_streams(payments, feed, data.new_job("matching")).final()


def stream_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each card's payment count, time span, hourly histogram and location centroid."""
    data = DataFolder(spark, data_dir)
    return _aggregate_payments(data, summaries.keep_card_activity, "activity")


def stream_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a global heat map of payments and labelled anomalies."""
    data = DataFolder(spark, data_dir)
    return _aggregate_payments(data, summaries.keep_heat_map, "heat-map")


def stream_user_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a heat map of the latest payments on the cards in each user's profile."""
    data = DataFolder(spark, data_dir)
    users = profile_hashes.user_profiles(data.table("profile_store"))
    _, messages = data.merged_log()
    return user_maps.maintain_user_maps(
        messages, users, data.new_job("user-maps")
    ).final()


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily spend per card, updating totals for late-arriving payments."""
    data = DataFolder(spark, data_dir)
    return _aggregate_payments(data, summaries.keep_daily_spend, "daily-spend")


def stream_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute sliding windows in which a card has more than one payment."""
    data = DataFolder(spark, data_dir)
    return _aggregate_payments(data, summaries.keep_busy_windows, "windows")


def stream_late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments that arrive late relative to the stream's event-time progress."""
    data = DataFolder(spark, data_dir)
    return intake.report_late_payments(
        data.stream("payments"), data.new_job("lateness")
    ).final()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent payments in the stream."""
    data = DataFolder(spark, data_dir)
    return _aggregate_payments(data, intake.drop_resends, "resends")


def _aggregate_payments(
    data: DataFolder,
    start_stream: Callable[[DataFrame, StreamJob], LiveTable],
    purpose: str,
) -> DataFrame:
    """Run a streaming job sized for the whole payments table, which arrives as one micro-batch."""
    job = replace(data.new_job(purpose), batch_rows=data.table("payments").count())
    return start_stream(data.stream("payments"), job).final()


def _detect_in_payments(
    data: DataFolder, detector: Detector, memory: DetectorState = EMPTY_STATE
) -> DataFrame:
    payments = data.stream("payments")
    job = data.new_job("detection")
    return detection.detect_in_payments(payments, detector, job, memory).final()
