"""Rule evaluation and tuning on the labelled archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardwatch.jobs import archive
from cardwatch.operators import card_conflicts, evaluation, tuning
from cardwatch.plans import rules
from cardwatch.plans.data_folder import DataFolder
from cardwatch.plans.models import TRAINING_CUTOFF


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the producer's labels."""
    payments = DataFolder(spark, data_dir).valid_payments()
    return evaluation.build_scorecard(rules.all_alarms(spark, data_dir), payments)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule coverage of each labelled fraud scenario, including undetected anomalies."""
    payments = DataFolder(spark, data_dir).valid_payments()
    return evaluation.compute_label_coverage(
        rules.all_alarms(spark, data_dir), payments
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often two rules flag the same payment, to identify redundant rules."""
    return evaluation.compute_rule_overlap(rules.all_alarms(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest six rules at four thresholds each."""
    data = DataFolder(spark, data_dir)
    return evaluation.backtest(data.valid_payments(), data.rule_memory())


def tune_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly tune thresholds for recall within a budget of one alarm per twenty payments.

    Thresholds are tuned on payments before April 2025; later payments form the holdout set.
    """
    data = DataFolder(spark, data_dir)
    is_held_out = col("ts") >= lit(TRAINING_CUTOFF)
    return tuning.tune_thresholds(
        data.valid_payments(), data.rule_memory(), held_out=is_held_out
    )


def event_time_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms caused or suppressed by late-arriving payments."""
    data = DataFolder(spark, data_dir)
    return evaluation.compare_arrival_and_event_order(
        data.valid_payments(), data.rule_memory()
    )


def reconcile_alarm_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches between rule alarms and an external detector's, per card and alarm type."""
    data = DataFolder(spark, data_dir)
    output_dir = data.new_output("reconciling")
    feed = data.table("alarm_feed")
    return archive.reconcile_feed(
        data.table("payments"), data.cards(), feed, output_dir
    )


def card_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that conflict with another of the same user's cards within five minutes."""
    return card_conflicts.find_card_conflicts(
        DataFolder(spark, data_dir).valid_payments()
    )
