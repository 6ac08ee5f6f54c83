"""Estimates and samples stay within their error bounds of the exact result."""

from bisect import bisect_left, bisect_right
from statistics import median

import pytest
from pyspark.sql.functions import col, lit

from cardwatch.operators import alarm_reports, traffic
from cardwatch.plans import reports
from cardwatch.plans.data_folder import DataFolder
from cardwatch.plans.sql import equivalent_sql
from tests.support.brute_rules import group_by_key, get_valid_payments
from tests.support.compare import (
    assert_same_rows,
    rows_of,
    run_duckdb_query,
    read_table_rows,
)


def assert_quantiles(row, values):
    assert row.n_payments == len(values) and row.p50 <= row.p90 <= row.p99
    tolerance = 0.001 * len(values) + 1
    for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_quantiles(spark, data_dir):
    payments_by_card = group_by_key(
        get_valid_payments(read_table_rows(data_dir, "payments")), "card_id"
    )
    estimates = reports.value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(payments_by_card)
    for row in estimates:
        assert_quantiles(
            row, sorted(payment["value"] for payment in payments_by_card[row.card_id])
        )


def test_quantiles_for_card_spanning_many_partitions(spark):
    size = 1_000_003
    shuffled = (col("id") * 7919 % size).cast("double").alias("value")
    payments = spark.range(size, numPartitions=40).select(
        lit(1).alias("card_id"), shuffled
    )
    assert_quantiles(traffic.estimate_value_quantiles(payments).first(), range(size))


def test_active_cards(spark, data_dir):
    payments = get_valid_payments(read_table_rows(data_dir, "payments"))
    dated = [payment | {"date": payment["ts"].date()} for payment in payments]
    payments_by_date = group_by_key(dated, "date")
    estimates = reports.active_cards_estimate(spark, data_dir).collect()
    assert {row.payment_date: row.n_payments for row in estimates} == {
        date: len(payments) for date, payments in payments_by_date.items()
    }
    for row in estimates:
        payments_30d = [
            payment
            for payment in dated
            if 0 <= (row.payment_date - payment["date"]).days < 30
        ]
        for estimate, payments, key in [
            (row.cards_day, payments_by_date[row.payment_date], "card_id"),
            (row.cards_30d, payments_30d, "card_id"),
            (row.users_30d, payments_30d, "user_id"),
        ]:
            assert estimate == pytest.approx(
                len(group_by_key(payments, key)), rel=0.05, abs=2
            )


def test_review_sample_is_stratified_and_deterministic(spark, data_dir):
    sampled_rows = rows_of(reports.alarm_review_sample(spark, data_dir))
    samples = group_by_key(sampled_rows, "alarm_type")
    population = group_by_key(
        run_duckdb_query(data_dir, equivalent_sql("delivered_alarms")), "alarm_type"
    )
    assert samples.keys() == population.keys()
    for alarm_type, sample in samples.items():
        all_seqs = {alarm["alarm_seq"] for alarm in population[alarm_type]}
        sampled_seqs = {alarm["alarm_seq"] for alarm in sample}
        assert sampled_seqs <= all_seqs and len(sample) == len(sampled_seqs) == min(
            100, len(all_seqs)
        )
        weights = {(alarm["n_of_type"], alarm["weight"]) for alarm in sample}
        assert weights == {(len(all_seqs), len(all_seqs) / len(sample))}
        if len(all_seqs) >= 200:
            assert 25 <= sum(seq < median(all_seqs) for seq in sampled_seqs) <= 75

    repartitioned = DataFolder(spark, data_dir).delivered_alarms().repartition(7)
    assert_same_rows(alarm_reports.sample_for_review(repartitioned), sampled_rows)
