"""Evaluation metrics that compare rules with the producer's labels and with each other.

An alarm's `payment_seq` identifies the payment it flags.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from cardwatch import schemas
from cardwatch.functions.labels import is_anomaly, scenario
from cardwatch.operators.card_rules import CARD_RULES
from cardwatch.operators.detection import Detector, DetectorState
from cardwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Maps a rule name to its alarm type, the `Thresholds` field to vary, and the candidate values.
Trials = Mapping[str, tuple[str, str, Sequence[int]]]
BACKTEST_TRIALS: Trials = {
    "very_high_value": (
        schemas.VERY_HIGH_VALUE,
        "very_high_value",
        (2000, 5000, 10000, 15000),
    ),
    "rapid_transactions": (schemas.RAPID_TRANSACTIONS, "rapid_seconds", (1, 5, 10, 60)),
    "pin_avoidance": (schemas.PIN_AVOIDANCE, "pin_seconds", (60, 120, 300, 600)),
    "impossible_travel": (
        schemas.IMPOSSIBLE_TRAVEL,
        "travel_kmh",
        (300, 600, 900, 1200),
    ),
    "many_no_pin": (schemas.MANY_NO_PIN, "low_count", (3, 5, 7, 9)),
    "ten_times_average": (schemas.TEN_TIMES_AVERAGE, "average_factor", (3, 5, 10, 20)),
}


def build_scorecard(alarms: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute counts, precision and recall for each of the ten rules.

    Unlabelled payments do not affect precision or recall.
    """
    flagged = alarms.groupBy(col("payment_seq").alias("seq"), "alarm_type").count()
    rule_counts = (
        flagged.join(payments, "seq")
        .groupBy("alarm_type")
        .agg(
            F.sum("count").alias("n_alarms"),
            count("*").alias("n_flagged"),
            count_if("anomaly").alias("n_true"),
            count_if(~col("anomaly")).alias("n_false"),
        )
    )
    all_rules = payments.agg(count_if("anomaly").alias("n_anomalies")).select(
        explode(lit(list(schemas.ALARM_TYPES))).alias("alarm_type"), "n_anomalies"
    )
    metrics = {
        "rule_precision": try_divide("n_true", col("n_true") + col("n_false")),
        "rule_recall": try_divide("n_true", "n_anomalies"),
    }
    scorecard = (
        all_rules.join(rule_counts, "alarm_type", "left").fillna(0).withColumns(metrics)
    )
    return scorecard.drop("n_anomalies")


def compute_label_coverage(alarms: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the share of each labelled scenario's payments flagged by each rule, or by `none`."""
    anomalies = payments.filter(is_anomaly()).select(
        "seq", coalesce(scenario(), lit("unknown")).alias("scenario")
    )
    alarm_type = explode(coalesce("types", lit(["none"]))).alias("alarm_type")
    return (
        anomalies.join(_collect_types_per_payment(alarms), "seq", "left")
        .select("scenario", alarm_type)
        .groupBy("scenario", "alarm_type")
        .agg(count("*").alias("n_payments"))
        .join(anomalies.groupBy("scenario").count(), "scenario")
        .withColumn("share_of_scenario", col("n_payments") / col("count"))
        .drop("count")
    )


def compute_rule_overlap(alarms: DataFrame) -> DataFrame:
    """For each pair of rules, count the payments flagged by both and compute Jaccard similarity.

    Payments are pre-aggregated by rule set, so pairs are only generated within those few sets.
    """
    pairs = (
        _collect_types_per_payment(alarms)
        .groupBy("types")
        .count()
        .withColumn("type_a", explode("types"))
        .withColumn("type_b", explode("types"))
        .groupBy("type_a", "type_b")
        .agg(F.sum("count").alias("n_both"))
    )
    # A rule's largest overlap is with itself, so the maximum equals its total flagged count.
    n_a, n_b = (
        F.max("n_both").over(Window.partitionBy(key)) for key in ("type_a", "type_b")
    )
    return (
        pairs.select("type_a", "type_b", n_a.alias("n_a"), n_b.alias("n_b"), "n_both")
        .filter(col("type_a") < col("type_b"))
        .withColumn(
            "jaccard", col("n_both") / (col("n_a") + col("n_b") - col("n_both"))
        )
    )


def backtest(
    payments: DataFrame,
    memory: DetectorState,
    trials: Trials = BACKTEST_TRIALS,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count alarms, cards and labelled anomalies per trial threshold in one pass over history."""
    rules, trial_rows = {}, []
    for rule_name, (alarm_type, field, values) in trials.items():
        for value in values:
            rule = CARD_RULES[alarm_type](replace(limits, **{field: value}))
            rules[f"{rule_name}={value}"] = replace(rule, details={})
            trial_rows.append((f"{rule_name}={value}", rule_name, value))
    anomalies = payments.filter(is_anomaly()).select(col("seq").alias("true_seq"))
    trial_counts = (
        Detector(rules, limits=limits)
        .alarms(payments, memory)
        .join(anomalies, col("payment_seq") == col("true_seq"), "left")
        .groupBy("alarm_type")
        .agg(
            count("*").alias("n_alarms"),
            count_distinct("card_id").alias("n_cards"),
            count_distinct("true_seq").alias("n_true"),
        )
    )
    all_trials = payments.sparkSession.createDataFrame(
        trial_rows, "alarm_type STRING, rule_name STRING, threshold INT"
    )
    return (
        all_trials.join(trial_counts, "alarm_type", "left").drop("alarm_type").fillna(0)
    )


def compare_arrival_and_event_order(
    payments: DataFrame, memory: DetectorState, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the flags raised only in arrival order or only in event-time order.

    `found_in` identifies the ordering that produced each flag.
    """
    order_dependent_types = sorted(
        set(schemas.ALARM_TYPES) - set(schemas.THRESHOLD_ALARMS)
    )
    detector = Detector.of(order_dependent_types, limits)
    arrival_alarms = detector.alarms(payments, memory)
    with_sort_key = payments.withColumn("moment", struct("ts", "seq"))
    event_time_alarms = detector.alarms(with_sort_key, memory, order="moment")
    flag_keys = ["payment_seq", "alarm_type", "card_id"]
    return (
        arrival_alarms.select(*flag_keys, lit(True).alias("on_arrival"))
        .union(event_time_alarms.select(*flag_keys, lit(False)))
        .groupBy(flag_keys)
        .agg(
            bool_and("on_arrival").alias("always"), bool_or("on_arrival").alias("ever")
        )
        .filter(col("always") == col("ever"))
        .select(
            *flag_keys,
            when(col("ever"), "arrival").otherwise("event_time").alias("found_in"),
        )
    )


def _collect_types_per_payment(alarms: DataFrame) -> DataFrame:
    return alarms.groupBy(col("payment_seq").alias("seq")).agg(
        sort_array(collect_set("alarm_type")).alias("types")
    )
