"""Splitting a hot key into segments must distribute the work without changing results."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, when

from cardwatch import schemas
from cardwatch.operators import running, skew, state_machine
from cardwatch.operators.detection import Detector
from cardwatch.operators.timelines import SEGMENT, Timelines
from tests.support import brute_rules
from tests.support.builders import create_input_df, make_payment
from tests.support.compare import assert_same_rows, collect_non_null_fields

HOT_KEY = 7
pytestmark = pytest.mark.usefixtures("small_segments")


@pytest.fixture(scope="module")
def events():
    """Generate skewed events: half use `HOT_KEY`. `rare` has null runs longer than a segment."""
    rng = random.Random(1)
    return [
        {
            "key": HOT_KEY if seq % 2 else rng.randrange(100, 140),
            "seq": seq,
            "number": rng.randrange(-50, 50),
            "rare": seq if rng.random() < 0.01 else None,
        }
        for seq in range(2000)
    ]


def create_events_df(spark, events):
    return spark.createDataFrame(
        events, "key BIGINT, seq BIGINT, number BIGINT, rare BIGINT"
    )


def summaries():
    number = col("number")
    return {
        "count": running.count(),
        "total": running.total(col("rare")),
        "maximum": running.maximum(number),
        "first": running.first(number),
        "previous": running.previous("seq", "rare"),
        "latest": running.last_non_null(col("rare")),
        "trailing": running.last_n(number, 60),
        "greatest": running.top_n(number, 3),
    }


def brute_force_expected_rows(events):
    expected = []
    for rows in brute_rules.group_by_key(events, "key").values():
        for count, row in enumerate(rows):
            numbers = [prior_row["number"] for prior_row in rows[:count]]
            rare_values = [
                prior_row["rare"]
                for prior_row in rows[:count]
                if prior_row["rare"] is not None
            ]
            previous = (
                {name: rows[count - 1][name] for name in ("seq", "rare")}
                if count
                else None
            )
            expected.append(
                {
                    "seq": row["seq"],
                    "count": count,
                    "total": sum(rare_values) if rare_values else None,
                    "maximum": max(numbers, default=None),
                    "first": numbers[0] if numbers else None,
                    "previous": previous,
                    "latest": rare_values[-1] if rare_values else None,
                    "trailing": numbers[-60:],
                    "greatest": sorted(numbers, reverse=True)[:3],
                }
            )
    return expected


def test_only_hot_key_is_segmented(spark, events):
    rows = (
        Timelines.of(create_events_df(spark, events), "key")
        .rows.select("key", SEGMENT)
        .collect()
    )
    segment_sizes = Counter(map(tuple, rows))
    assert {key for key, segment in segment_sizes if segment > 0} == {HOT_KEY}
    assert max(size for (key, _), size in segment_sizes.items() if key == HOT_KEY) == 25


def test_segment_size_grows_to_respect_max_segments(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SEGMENTS", 64)
    key = when(col("id") % 3 == 0, HOT_KEY).otherwise(col("id") + 100)
    events_df = spark.range(300_000).select(
        key.alias("key"), (col("id") * col("id")).alias("seq")
    )
    hot_key_df = Timelines.of(events_df, "key").rows.filter(col("key") == HOT_KEY)
    segment_sizes = [
        count for _, count in hot_key_df.groupBy(SEGMENT).count().collect()
    ]
    assert sum(segment_sizes) == 100_000
    assert len(segment_sizes) <= 64 and max(segment_sizes) < 2 * 300_000 / 64


def test_scan_matches_unsegmented_window(spark, events):
    scanned = Timelines.of(create_events_df(spark, events), "key").scan(summaries())
    assert_same_rows(
        scanned.rows.select("seq", *summaries()), brute_force_expected_rows(events)
    )


def test_backward_scan_matches_unsegmented_window(spark, events):
    scanned = Timelines.of(create_events_df(spark, events), "key").scan_backward(
        summaries()
    )
    assert_same_rows(
        scanned.rows.select("seq", *summaries()),
        brute_force_expected_rows(events[::-1]),
    )


def test_scan_resumes_from_saved_state(spark, events):
    state_df = (
        Timelines.of(create_events_df(spark, events[:900]), "key")
        .scan(summaries())
        .memory()
    )
    state_df = spark.createDataFrame(state_df.toArrow())
    scanned = Timelines.of(create_events_df(spark, events[900:]), "key").scan(
        summaries(), state_df
    )
    expected = [row for row in brute_force_expected_rows(events) if row["seq"] >= 900]
    assert_same_rows(scanned.rows.select("seq", *summaries()), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    events_df = create_events_df(spark, [*events, {"key": None, "seq": -1}])
    lookup_df = spark.createDataFrame(
        [(HOT_KEY, 1), (HOT_KEY, 2), (100, 3), (None, 4)], "key BIGINT, x INT"
    )
    salted_df = skew.salted_join(events_df, lookup_df, "key", how)
    assert Counter(salted_df.collect()) == Counter(
        events_df.join(lookup_df, "key", how).collect()
    )


def check_multi_card_and_count_passes(spark, monkeypatch, payments):
    """Check multi-card alarms against the brute-force reference and return the number of passes."""
    run_segments_spy = Mock(wraps=state_machine._run_segments)
    monkeypatch.setattr(state_machine, "_run_segments", run_segments_spy)
    alarms_df = Detector.of([schemas.MULTI_CARD_DISTANCE]).alarms(
        create_input_df(spark, "payments", payments)
    )
    expected = brute_rules.all_alarms(payments)
    expected = [
        alarm
        for alarm in expected
        if alarm["alarm_type"] == schemas.MULTI_CARD_DISTANCE
    ]
    assert expected
    assert_same_rows(collect_non_null_fields(alarms_df), expected)
    return run_segments_spy.call_count


def test_state_depending_on_full_history_needs_far_fewer_passes_than_segments(
    spark, monkeypatch
):
    """Two distant cards alternate, so every second payment since the start raises an alarm."""
    spark.conf.set(skew.MIN_SEGMENT_SETTING, "100")
    payments = [
        make_payment(n, n, card_id=n % 2, longitude=90.0 * (n % 2))
        for n in range(10_000)
    ]
    assert 2 < check_multi_card_and_count_passes(spark, monkeypatch, payments) < 15


def test_future_dated_payments_need_no_extra_passes(spark, monkeypatch):
    """Future-dated payments stay in user state across all segments and cause one alarm at the end."""
    payments = [
        make_payment(0, 1e6, card_id=2, longitude=90.0),
        make_payment(1, 1e6 + 1, card_id=2),
    ]
    payments += [make_payment(n, n) for n in range(2, 400)] + [
        make_payment(400, 1e6 + 2)
    ]
    assert check_multi_card_and_count_passes(spark, monkeypatch, payments) == 2
