"""Query tests on small inputs with hand-computed expected results."""

import pytest

from cardwatch.plans.catalog import QUERIES
from tests.support.builders import at, make_payment, write_data_folder


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name: str, columns: str, **tables) -> list[tuple]:
        result_df = QUERIES[query_name](
            spark, write_data_folder(tmp_path / query_name, **tables)
        )
        return sorted(map(tuple, result_df.selectExpr(*columns.split(", ")).collect()))

    return run_query


def feed(*alarms: tuple) -> list[dict]:
    return [
        {
            "alarm_seq": seq,
            "alarm_time": at(seconds),
            "alarm_type": alarm_type,
            "card_id": card_id,
        }
        for seq, seconds, alarm_type, card_id in alarms
    ]


def test_alarm_matches_first_arriving_payment_under_one_second_apart(ask):
    alarms = feed((1, 10, "B", 1), (2, 10, "A", 1), (2, 10, "A", 1), (3, 21, "C", 1))
    tables = {
        "payments": [
            make_payment(1, 10.9),
            make_payment(2, 10),
            make_payment(3, 20),
            make_payment(4, 30),
        ],
        "alarm_feed": alarms + feed((4, 29.000001, "D", 1), (5, 20, "E", 2)),
    }
    expected = [(1, 2, "A"), (2, 0, None), (3, 0, None), (4, 1, "D")]
    assert ask("match_alarms", "seq, n_alarms, alarm_type", **tables) == expected
    assert ask("unmatched_alarms", "alarm_seq", **tables) == [(3,), (5,)]


def test_last_activity_uses_event_time_and_prefers_profile_on_tie(ask):
    tables = {
        "user_profiles": [{"user_id": user_id} for user_id in (1, 2, 3)],
        "card_profiles": [
            {"card_id": card_id, "user_id": 1, "last_ts": at(50)} for card_id in (8, 7)
        ],
        "payments": [
            make_payment(1, 50),
            *(
                make_payment(seq, seconds, card_id=seq, user_id=2)
                for seq, seconds in ((2, 9), (3, 9), (4, 5))
            ),
        ],
    }
    assert ask("user_last_activity", "user_id, card_id", **tables) == [
        (1, 7),
        (2, 2),
        (3, None),
    ]


def test_risk_propagates_evenly_through_shared_location(ask):
    payments = [make_payment(1, anomaly=True), make_payment(2, card_id=2)]
    payments.append(make_payment(3, card_id=3, latitude=5.0))
    risk_scores = ask("risk_propagation", "card_id, round(risk,9)", payments=payments)
    assert risk_scores == [(1, 0.575), (2, 0.425), (3, 0.0)]


def test_velocity_windows_include_lower_bound_and_exclude_current_timestamp(ask):
    timed_values = [
        (300, 20.0),
        (0, 10.0),
        (0, -5.0),
        (300.000001, 60.0),
        (86_700, 1.0),
    ]
    payments = [
        make_payment(seq, seconds, value=value)
        for seq, (seconds, value) in enumerate(timed_values)
    ]
    assert ask(
        "payment_velocity", "seq, n_5min, n_24h, max_24h, past_mean", payments=payments
    ) == [
        (0, 2, 2, 10.0, 10.0),
        (1, 0, 0, None, None),
        (2, 0, 0, None, None),
        (3, 1, 3, 20.0, 15.0),
        (4, 0, 2, 60.0, 30.0),
    ]


def test_incident_ends_when_alarm_gap_exceeds_one_hour(ask):
    alarms = feed(
        (2, 0, "A", 1), (1, 0, "b", 1), (3, 3600, "A", 1), (4, 7200.000001, "C", 1)
    )
    incidents = ask(
        "alarm_incidents", "n_alarms, first_type, alarm_types", alarm_feed=2 * alarms
    )
    assert incidents == [(1, "C", ["C"]), (3, "b", ["A", "b"])]


def test_scorecard_excludes_unlabelled_payments_from_precision_and_recall(ask):
    value_labels = [(-1.0, True), (-1.0, False), (-1.0, None), *3 * [(150.0, True)]]
    payments = [
        make_payment(n, 900 * n, value=v, anomaly=a)
        for n, (v, a) in enumerate(value_labels)
    ]
    columns = "n_alarms, alarm_type, rule_precision, rule_recall"
    *untriggered_rules, negative_rule = ask(
        "rule_scorecard", columns, payments=payments
    )
    assert negative_rule == (3, "NegativeTransaction", 0.5, 0.25)
    assert [(row[0], *row[2:]) for row in untriggered_rules] == 9 * [(0, None, 0.0)]
