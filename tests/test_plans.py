"""Query plan properties that determine scalability on large datasets."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from cardwatch.operators import matching, shared_spots, skew
from cardwatch.plans import rules
from cardwatch.plans.catalog import QUERIES
from cardwatch.plans.data_folder import DataFolder
from cardwatch.sources import decoding
from tests.support.builders import (
    add_table_file,
    at,
    create_input_df,
    make_message,
    make_payment,
    write_data_folder,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_queries_accept_empty_tables_and_avoid_slow_operators(
    spark, empty_dir, plan_of, name
):
    result = QUERIES[name](spark, empty_dir)
    plan = plan_of(result)
    assert not any(
        operator in plan
        for operator in ("Cartesian", "NestedLoopJoin", "BatchEvalPython")
    )
    fixed_row_counts = {
        "profile_counts": 1,
        "rule_scorecard": 10,
        "tune_rule_thresholds": 10,
        "threshold_backtest": 24,
    }
    assert len(result.collect()) == fixed_row_counts.get(name, 0)


def test_threshold_rules_use_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(rules.very_high_value(spark, sample_dir), "formatted")
    assert "GreaterThanOrEqual(value,10000.0)" in plan
    assert "Exchange" not in plan and "anomaly" not in plan


def test_all_ten_rules_take_two_shuffles(spark, sample_dir, plan_of):
    plan = plan_of(rules.all_alarms(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == plan.count("+- Sort ") == 2


def test_skewed_card_is_partitioned_by_segment(
    spark, awkward_dir, small_segments, plan_of
):
    plan = plan_of(rules.rapid_transactions(spark, awkward_dir))
    first_shuffle = next(
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    )
    assert "_segment" in first_shuffle


def test_messages_are_parsed_once_and_shuffled_only_to_use_idle_cores(
    spark, tmp_path, plan_of
):
    cores = spark.sparkContext.defaultParallelism
    for n_files in range(1, cores + 1):
        add_table_file(tmp_path, "topic_messages", [make_message(n_files, "{}")])
        log = DataFolder(spark, str(tmp_path)).table("topic_messages")
        plan = plan_of(decoding.decode_valid_payments(log))
        assert plan.count("from_json") == 2, "once to split an array, and once per item"
        assert ("Exchange" in plan) == (n_files < cores)


def test_skewed_spot_and_ring_joins_are_salted(spark, small_segments, monkeypatch):
    original_join = skew.SaltedRows.join
    max_sizes = {}

    def spy_join(salted, *args):
        sizes = salted.rows.groupBy(salted._key, "_salt").count().collect()
        max_sizes[salted._key] = max(
            [max_sizes.get(salted._key, 0), *(row[-1] for row in sizes)]
        )
        return original_join(salted, *args)

    monkeypatch.setattr(skew.SaltedRows, "join", spy_join)
    rows = [
        make_payment(n, card_id=n, anomaly=True, latitude=max(0, n - 899) / 2)
        for n in range(1000)
    ]
    payments = create_input_df(spark, "payments", rows)
    assert (
        shared_spots.find_card_rings(payments)
        .filter("ring_id = 0 AND ring_size = 900")
        .count()
        == 900
    )
    risks = [
        card.risk for card in shared_spots.propagate_risk(payments, steps=1).collect()
    ]
    assert risks == pytest.approx([1 / 1000] * 1000)
    assert max_sizes.keys() == {"meeting", "component", "spot", "card_id"}
    assert max(max_sizes.values()) < 100


def test_risk_propagation_step_shuffles_scores_but_not_edges(
    spark, monkeypatch, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    original_checkpointed = shared_spots.checkpointed
    plans = []

    def spy_checkpointed(df):
        plans.append(plan_of(df, "formatted"))
        return original_checkpointed(df)

    monkeypatch.setattr(shared_spots, "checkpointed", spy_checkpointed)
    rows = [
        make_payment(n, card_id=n % 5, anomaly=True, latitude=n % 3 / 2)
        for n in range(15)
    ]
    risks = shared_spots.propagate_risk(
        create_input_df(session, "payments", rows), steps=2
    ).collect()
    assert [card.risk for card in risks] == pytest.approx([0.2] * 5)
    shuffle_inputs = re.findall(
        r"Exchange\n(Input.*)\nArguments: .*ENSURE_REQUIREMENTS", plans[-1]
    )
    assert shuffle_inputs and not any(
        "share_of" in columns for columns in shuffle_inputs
    )


def test_card_and_user_segment_boundaries_share_one_sample(
    spark, sample_dir, monkeypatch
):
    original_sample, sampled_keys = skew._sample, []
    monkeypatch.setattr(
        skew,
        "_sample",
        lambda *args: sampled_keys.append(args[1]) or original_sample(*args),
    )
    rules.all_alarms(spark, sample_dir)
    assert sampled_keys == [["card_id", "user_id"]]


@pytest.mark.parametrize(
    "operator", [matching.matched_alarms, matching.unmatched_alarms]
)
def test_alarms_with_same_timestamp_are_spread_across_partitions(spark, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    alarms = [
        {"alarm_seq": n, "alarm_time": at(0), "card_id": 1 + n % 2} for n in range(2000)
    ]
    result = operator(
        create_input_df(session, "alarm_feed", alarms),
        create_input_df(session, "payments", [make_payment(1)]),
    )
    partition_sizes = [
        row["count"] for row in result.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 500
