"""Payment archive jobs: validate payments, backfill alarms and publish both."""

from pyspark.sql import DataFrame

from cardwatch import schemas
from cardwatch.functions.times import utc_date
from cardwatch.operators import reconciliation
from cardwatch.operators.detection import Detector, DetectorState
from cardwatch.operators.validation import (
    delivered_alarms,
    find_invalid_payments,
    valid_payments,
)
from cardwatch.sources import encoding
from cardwatch.sources.folders import checkpointed
from cardwatch.sources.logs import append_to_log
from cardwatch.sources.tables import replace_table
from cardwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def split_archive(payments: DataFrame, output_dir: str) -> DataFrame:
    """Write the `clean` table, partitioned by UTC date, then write and return `quarantine`."""
    clean = valid_payments(payments).withColumn("payment_date", utc_date("ts"))
    replace_table(clean, f"{output_dir}/clean", partition_by="payment_date")
    return _write_quarantine(payments, output_dir)


def backfill(
    payments: DataFrame,
    profiles: DataFrame,
    output_dir: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run all ten rules, then write and return the `alarms` table, partitioned by UTC date.

    Invalid payments are written to the `quarantine` table.
    """
    _write_quarantine(payments, output_dir)
    detector = Detector.of(limits=limits)
    alarms = detector.alarms(
        valid_payments(payments), DetectorState.from_profiles(profiles)
    )
    alarms_with_date = alarms.withColumn("alarm_date", utc_date("alarm_time"))
    alarm_table = alarms_with_date.select(schemas.ALARM_TABLE_COLUMNS)
    return replace_table(alarm_table, f"{output_dir}/alarms", partition_by="alarm_date")


def publish_payments(payments: DataFrame, output_dir: str) -> DataFrame:
    """Append valid payments that are not yet in the `messages` log, and return the full log.

    The detection stream can consume the log as it grows, or resume from it later.
    """
    messages = encoding.encode_payment_messages(valid_payments(payments))
    return append_to_log(messages, f"{output_dir}/messages")


def publish_alarms(alarms: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the `alarm_messages` table: one JSON `message` per alarm of any type."""
    message = encoding.encode_alarm_json(alarms.schema).alias("message")
    return replace_table(
        alarms.select("seq", "payment_seq", message), f"{output_dir}/alarm_messages"
    )


def reconcile_feed(
    payments: DataFrame,
    profiles: DataFrame,
    feed: DataFrame,
    output_dir: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Reconcile the rules' alarms with an external feed; write and return the `agreement` table.

    Alarms raised by only one side are written to the `unpaired` table for review.
    """
    detector = Detector.of(limits=limits)
    internal_alarms = detector.alarms(
        valid_payments(payments), DetectorState.from_profiles(profiles)
    )
    alarms = checkpointed(
        reconciliation.with_pairing(internal_alarms, delivered_alarms(feed))
    )
    replace_table(
        alarms.filter("NOT is_paired").drop("is_paired"), f"{output_dir}/unpaired"
    )
    return replace_table(
        reconciliation.count_pairings(alarms), f"{output_dir}/agreement"
    )


def _write_quarantine(payments: DataFrame, output_dir: str) -> DataFrame:
    return replace_table(find_invalid_payments(payments), f"{output_dir}/quarantine")
