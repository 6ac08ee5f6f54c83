"""Plans that run the fraud rules over the payment archive, individually or together.

"Previous" always refers to arrival order (`seq`). Resent payments are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from cardwatch import schemas
from cardwatch.jobs import archive
from cardwatch.operators import card_history
from cardwatch.operators.detection import Detector
from cardwatch.plans.data_folder import DataFolder


def all_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten rules and return the alarms with their details, without writing output."""
    data = DataFolder(spark, data_dir)
    return Detector.of().alarms(data.valid_payments(), data.rule_memory())


def backfill_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alarm table from the archive and return it."""
    data = DataFolder(spark, data_dir)
    return archive.backfill(
        data.table("payments"), data.cards(), data.new_output("backfill")
    )


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into valid and quarantined rows; return the validation failures."""
    data = DataFolder(spark, data_dir)
    quarantine = archive.split_archive(
        data.table("payments"), data.new_output("validation")
    )
    return quarantine.select("seq", "card_id", "bad_fields")


def negative_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments with a negative amount."""
    return _run_rule(spark, data_dir, schemas.NEGATIVE_TRANSACTION)


def very_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments of 10,000 or more."""
    return _run_rule(spark, data_dir, schemas.VERY_HIGH_VALUE)


def limit_exceeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments that exhaust the card's available limit."""
    return _run_rule(spark, data_dir, schemas.LIMIT_EXCEEDED)


def rapid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments made less than ten seconds after the card's previous payment."""
    return _run_rule(spark, data_dir, schemas.RAPID_TRANSACTIONS)


def pin_avoidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments below 100 that follow another payment below 100 within five minutes."""
    return _run_rule(spark, data_dir, schemas.PIN_AVOIDANCE)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments that imply travel at 900 km/h or more from the card's previous payment."""
    return _run_rule(spark, data_dir, schemas.IMPOSSIBLE_TRAVEL)


def many_no_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tumbling windows of ten payments per card in which at least five are below 100."""
    return _run_rule(spark, data_dir, schemas.MANY_NO_PIN)


def multi_card_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments that imply travel at 900 km/h or more between two of a user's cards."""
    return _run_rule(spark, data_dir, schemas.MULTI_CARD_DISTANCE)


def ten_times_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments of at least 10x the card's baseline as each 20-payment window completes."""
    return _run_rule_with_profiles(spark, data_dir, schemas.TEN_TIMES_AVERAGE)


def dormant_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of payments on a card that had been inactive for more than 30 days."""
    return _run_rule_with_profiles(spark, data_dir, schemas.DORMANT_CARD_ACTIVITY).drop(
        "payment_seq"
    )


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's window means and the baseline each window was compared against."""
    data = DataFolder(spark, data_dir)
    return card_history.compute_rolling_baseline(data.valid_payments(), data.cards())


def travel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, elapsed time and speed between each card's consecutive payments."""
    return card_history.compute_travel_legs(
        DataFolder(spark, data_dir).valid_payments()
    )


def _run_rule(spark: SparkSession, data_dir: str, alarm_type: str) -> DataFrame:
    payments = DataFolder(spark, data_dir).valid_payments()
    return Detector.of([alarm_type]).alarms(payments).drop("payment_seq")


def _run_rule_with_profiles(
    spark: SparkSession, data_dir: str, alarm_type: str
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return Detector.of([alarm_type]).alarms(data.valid_payments(), data.rule_memory())
