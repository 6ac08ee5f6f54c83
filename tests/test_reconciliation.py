"""Reconciliation of rule-based alarms with an external detector's alarm feed."""

import random

from cardwatch import schemas
from cardwatch.jobs.archive import reconcile_feed
from cardwatch.plans.evaluation import reconcile_alarm_feed
from cardwatch.sources.tables import read_files
from tests.support import brute_rules
from tests.support.brute_logs import max_matching_size
from tests.support.builders import at, create_input_df, make_payment
from tests.support.compare import assert_same_rows, read_table_rows


def compute_expected_agreement(
    payments: list[dict], profiles: list[dict], feed: list[dict]
) -> list[dict]:
    internal_alarms = brute_rules.all_alarms(
        brute_rules.get_valid_payments(payments), profiles
    )
    times_by_key = {}
    for side, alarms in enumerate(
        [internal_alarms, {alarm["alarm_seq"]: alarm for alarm in feed}.values()]
    ):
        for alarm in alarms:
            key, time = (alarm["card_id"], alarm["alarm_type"]), alarm["alarm_time"]
            if None not in (*key, time):
                times_by_key.setdefault(key, ([], []))[side].append(time)
    columns = (
        "card_id alarm_type n_own n_outside n_paired n_own_only n_outside_only".split()
    )
    counts = (
        (key, len(a), len(b), max_matching_size(a, b))
        for key, (a, b) in times_by_key.items()
    )
    return [
        dict(zip(columns, (*key, a, b, n, a - n, b - n))) for key, a, b, n in counts
    ]


def test_reconciliation_finds_maximum_matching(spark, data_dir):
    tables = (
        read_table_rows(data_dir, name)
        for name in ("payments", "card_profiles", "alarm_feed")
    )
    assert_same_rows(
        reconcile_alarm_feed(spark, data_dir), compute_expected_agreement(*tables)
    )


def test_continuous_alarm_burst_on_one_card_is_matched_in_segments(
    spark, tmp_path, small_segments
):
    rng = random.Random(0)
    alarm_types = (schemas.NEGATIVE_TRANSACTION, schemas.RAPID_TRANSACTIONS)
    times = [rng.randrange(400) / 4 + rng.choice([0, 1e-6]) for _ in range(600)]
    payments = [
        make_payment(seq, seconds, value=-1.0)
        for seq, seconds in enumerate(times[:200])
    ]
    feed = [
        {
            "alarm_seq": n,
            "card_id": 1,
            "alarm_type": rng.choice(alarm_types),
            "alarm_time": at(seconds),
        }
        for n, seconds in enumerate(times[200:])
    ]
    tables = {"payments": payments, "card_profiles": [], "alarm_feed": feed + feed[:9]}
    expected = compute_expected_agreement(*tables.values())
    inputs = (create_input_df(spark, name, rows) for name, rows in tables.items())
    assert_same_rows(reconcile_feed(*inputs, str(tmp_path)), expected)
    n_unpaired = sum(row["n_own_only"] + row["n_outside_only"] for row in expected)
    assert read_files(spark, f"{tmp_path}/unpaired").count() == n_unpaired
