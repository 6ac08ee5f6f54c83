"""Test threshold tuning against an exhaustive grid search."""

from dataclasses import replace
from itertools import product

from cardwatch import schemas
from cardwatch.operators import tuning
from cardwatch.plans.data_folder import DataFolder
from cardwatch.plans.evaluation import tune_rule_thresholds
from cardwatch.plans.models import TRAINING_CUTOFF
from cardwatch.thresholds import DEFAULT_THRESHOLDS
from tests.support import brute_rules
from tests.support.compare import read_table_rows


def get_flagged_payments(data_dir, overrides, alarm_types):
    """Return the `payment_seq` of each alarm of the given types, including duplicates."""
    payments = brute_rules.get_valid_payments(read_table_rows(data_dir, "payments"))
    thresholds = replace(DEFAULT_THRESHOLDS, **overrides)
    alarms = brute_rules.all_alarms(
        payments, read_table_rows(data_dir, "card_profiles"), thresholds
    )
    return [
        alarm["payment_seq"] for alarm in alarms if alarm["alarm_type"] in alarm_types
    ]


def get_anomaly_seqs(data_dir):
    payments = brute_rules.get_valid_payments(read_table_rows(data_dir, "payments"))
    return {payment["seq"] for payment in payments if payment["anomaly"]}


def test_tuned_thresholds_reproduce_reported_metrics(spark, sample_dir):
    report = tune_rule_thresholds(spark, sample_dir).collect()
    assert [row.alarm_type for row in report] == list(schemas.ALARM_TYPES)
    enabled_rules = [row for row in report if row.enabled]
    thresholds = {row.parameter: row.threshold for row in enabled_rules}
    flagged = get_flagged_payments(
        sample_dir, thresholds, {row.alarm_type for row in enabled_rules}
    )
    totals = report[0]
    anomalies = get_anomaly_seqs(sample_dir)
    payments = brute_rules.get_valid_payments(read_table_rows(sample_dir, "payments"))
    held_out = {
        payment["seq"] for payment in payments if payment["ts"] >= TRAINING_CUTOFF
    }
    assert totals.held_out_alarms == sum(seq in held_out for seq in flagged)
    assert totals.held_out_anomalies == len(anomalies & held_out)
    assert (
        totals.held_out_caught
        == len(anomalies & held_out & set(flagged))
        > len(anomalies & held_out) / 2
    )

    flagged, anomalies = [
        seq for seq in flagged if seq not in held_out
    ], anomalies - held_out
    assert len(flagged) == sum(row.n_alarms for row in report) == totals.total_alarms
    assert totals.total_alarms <= totals.alarm_budget
    assert (totals.total_caught, totals.n_anomalies) == (
        len(anomalies.intersection(flagged)),
        len(anomalies),
    )
    assert totals.total_caught > totals.n_anomalies / 2


def test_tuning_matches_exhaustive_grid_search(spark, awkward_dir):
    search_space = {name: tuning.SEARCH_SPACE[name] for name in schemas.ALARM_TYPES[:6]}
    data = DataFolder(spark, awkward_dir)
    anomalies = get_anomaly_seqs(awkward_dir)
    result = tuning.tune_thresholds(
        data.valid_payments(), data.rule_memory(), 0.6, search_space
    ).first()
    candidates_per_rule = [
        [
            [],
            *(
                get_flagged_payments(awkward_dir, {field: value}, {name})
                for value in values
            ),
        ]
        for name, (field, values) in search_space.items()
    ]
    combinations = [
        sum(combination, []) for combination in product(*candidates_per_rule)
    ]
    within_budget = [
        flagged for flagged in combinations if len(flagged) <= result.alarm_budget
    ]
    assert len(within_budget) < len(combinations)
    assert result.total_caught == max(
        len(anomalies.intersection(flagged)) for flagged in within_budget
    )
