"""Test the ten rules against hand-computed boundary cases and a brute-force reference."""

from dataclasses import dataclass, field
from operator import or_

import pytest
from pyspark.sql.functions import col

from cardwatch import schemas
from cardwatch.operators.card_history import History
from cardwatch.operators.card_rules import Rule
from cardwatch.operators.detection import Detector, DetectorState
from cardwatch.plans.data_folder import DataFolder
from cardwatch.plans.evaluation import event_time_replay
from cardwatch.thresholds import Thresholds
from tests.support import brute_rules
from tests.support.builders import at, create_input_df, make_payment
from tests.support.compare import (
    assert_same_rows,
    rows_of,
    read_table_rows,
    collect_non_null_fields,
)

MONTH = 2_592_000


@dataclass
class RuleCase:
    """Input payments in arrival order (`seq` starts at 1) and the expected alarm `fields`."""

    alarm_type: str
    arrivals: list[dict]
    expected: list[tuple]
    fields: tuple[str, ...] = ("seq",)
    profile: dict = field(default_factory=dict)


def arrivals_at_times(*seconds):
    return [{"seconds": second} for second in seconds]


def arrivals_with_values(*values):
    return [{"value": float(value)} for value in values]


def arrivals_at_locations(*locations):
    return [
        {"card": card, "seconds": time, "longitude": float(lon)}
        for card, time, lon in locations
    ]


def arrivals_with_spike(spike_value, count=30):
    return arrivals_with_values(
        *[spike_value if seq == 15 else 10 for seq in range(1, count + 1)]
    )


def average_case(arrivals, expected, stored=10.0):
    fields = ("seq", "payment_seq", "average")
    return RuleCase(
        schemas.TEN_TIMES_AVERAGE, arrivals, expected, fields, {"avg_value": stored}
    )


def dormant_case(arrivals, expected, stored=at(0)):
    fields = ("seq", "transactions_in_burst")
    return RuleCase(
        schemas.DORMANT_CARD_ACTIVITY, arrivals, expected, fields, {"last_ts": stored}
    )


def multi_card_case(locations, expected):
    fields = ("seq", "time_diff_seconds")
    return RuleCase(
        schemas.MULTI_CARD_DISTANCE, arrivals_at_locations(*locations), expected, fields
    )


BURST = arrivals_at_times(*(MONTH + 1 + 60 * step for step in range(5)))
CASES = {
    "zero is not negative": RuleCase(
        schemas.NEGATIVE_TRANSACTION, arrivals_with_values(-0.01, 0, -0.0), [(1,)]
    ),
    "ten thousand is very high": RuleCase(
        schemas.VERY_HIGH_VALUE, arrivals_with_values(9999.99, 10000), [(2,)]
    ),
    "a tenth of a cent is no limit": RuleCase(
        schemas.LIMIT_EXCEEDED,
        [{"available_limit": 0.001}, {"available_limit": 0.0011}],
        [(1,)],
    ),
    "ties and late arrivals are rapid": RuleCase(
        schemas.RAPID_TRANSACTIONS,
        arrivals_at_times(0, 9, 19, 19, 5),
        [(2,), (4,), (5,)],
    ),
    "both payments must be low and close": RuleCase(
        schemas.PIN_AVOIDANCE,
        [
            *map(
                or_,
                arrivals_at_times(0, 299, 599, 600, 601, 602),
                arrivals_with_values(50, 99.99, 50, 100, -5, 1),
            )
        ],
        [(2,), (6,)],
    ),
    "speed needs time to have passed": RuleCase(
        schemas.IMPOSSIBLE_TRAVEL,
        arrivals_at_locations(
            (0, 0, 0), (0, 444, 1), (0, 889, 2), (0, 889, 50), (0, 890, 50)
        ),
        [(2, 111.19, 901.58)],
        ("seq", "distance_km", "estimated_speed_kmh"),
    ),
    "antipodes are half the globe apart": RuleCase(
        schemas.IMPOSSIBLE_TRAVEL,
        arrivals_at_locations((0, 0, 0), (0, 60, 180)),
        [(20015.09,)],
        ("distance_km",),
    ),
    "five low payments in ten": RuleCase(
        schemas.MANY_NO_PIN,
        arrivals_with_values(*[50] * 5, *[100] * 5),
        [(10, 5)],
        ("seq", "low_count"),
    ),
    "four low payments, then an unfinished block": RuleCase(
        schemas.MANY_NO_PIN, arrivals_with_values(*[50] * 4, *[100] * 6, *[50] * 9), []
    ),
    "a spike alarms in both its windows": average_case(
        arrivals_with_spike(1000), [(20, 15, 10), (30, 15, 59.5)]
    ),
    "a small spike raises its own baseline": average_case(
        arrivals_with_spike(100), [(20, 15, 10)]
    ),
    "without a profile the first window only learns": average_case(
        arrivals_with_spike(1000), [(30, 15, 59.5)], stored=None
    ),
    "an unfinished window is silent": average_case(
        arrivals_with_spike(1000, count=19), []
    ),
    "zero is a baseline": average_case(
        arrivals_with_values(*[0] * 30), [(30, n, 0) for n in range(11, 31)]
    ),
    "refunds leave the baseline alone": average_case(
        arrivals_with_values(*[-1] * 20, *[100] * 10),
        [(30, n, 10) for n in range(21, 31)],
    ),
    "a burst repeats while the pause is remembered": dormant_case(
        BURST, [(2, 2), (3, 3), (4, 4)]
    ),
    "a new card is not dormant": dormant_case(BURST, [], stored=None),
    "exactly thirty days is no pause": dormant_case(
        arrivals_at_times(MONTH, MONTH + 60), []
    ),
    "a burst ends after an hour's gap": dormant_case(
        arrivals_at_times(MONTH + 1, MONTH + 3601, MONTH + 10000, MONTH + 20000),
        [(2, 2), (3, 2), (4, 2)],
    ),
    "a late payment can close the pause": dormant_case(
        arrivals_at_times(MONTH + 1, MONTH + 61, 100), [(2, 2)]
    ),
    "the greatest times are kept, not the last": dormant_case(
        arrivals_at_times(MONTH + 101, MONTH + 161, 4, 3, 2, 1),
        [(n, 2) for n in range(2, 7)],
        stored=at(100),
    ),
    "an alarm empties the user's memory": multi_card_case(
        [(0, 0, 0), (1, 60, 10), (0, 120, 0), (1, 190, 10)], [(2, 60), (4, 70)]
    ),
    "the oldest conflict is reported": multi_card_case(
        [(0, 0, 0), (1, 60, 0), (2, 120, 10)], [(3, 120)]
    ),
    "a late payment skips the newest entry": multi_card_case(
        [(0, 100, 0), (1, 40, 10)], []
    ),
    "a late payment meets the other entries": multi_card_case(
        [(0, 100, 0), (0, 200, 0), (1, 40, 10)], [(3, 60)]
    ),
    "only five payments are remembered": multi_card_case(
        [(0, 0, 0), *[(1, second, 0) for second in range(1, 6)], (1, 60, 10)], []
    ),
}


@pytest.fixture(scope="module")
def alarms_by_case(spark):
    """Run the detector once for all cases. Case n uses user ID n and card IDs starting at 10n."""
    payments, profiles = [], []
    for user_id, case in enumerate(CASES.values()):
        profiles.append({"card_id": 10 * user_id, **case.profile})
        for seq, arrival in enumerate(case.arrivals, 1):
            card_id = 10 * user_id + arrival.get("card", 0)
            payments.append(
                make_payment(seq, **arrival, card_id=card_id, user_id=user_id)
            )
    state = DetectorState.from_profiles(
        create_input_df(spark, "card_profiles", profiles)
    )
    alarms = rows_of(
        Detector.of().alarms(create_input_df(spark, "payments", payments), state)
    )
    return {
        name: [alarm for alarm in alarms if alarm["card_id"] // 10 == user_id]
        for user_id, name in enumerate(CASES)
    }


@pytest.mark.parametrize("name", CASES)
def test_rule_boundary_case(alarms_by_case, name):
    case = CASES[name]
    alarms = [
        alarm
        for alarm in alarms_by_case[name]
        if alarm["alarm_type"] == case.alarm_type
    ]
    assert (
        sorted(tuple(alarm[column] for column in case.fields) for alarm in alarms)
        == case.expected
    )


def test_all_thresholds_are_configurable(spark, awkward_dir, small_segments):
    thresholds = Thresholds(
        negative_below=-2,
        very_high_value=1000,
        exhausted_limit=-1,
        rapid_seconds=1,
        pin_value=96,
        pin_seconds=60,
        low_count=3,
        travel_kmh=20,
        average_factor=4,
        dormant_seconds=86400,
        burst_seconds=4000,
        burst_count=3,
        multi_card_kmh=50,
        block_size=4,
        window_size=30,
        window_step=7,
        times_per_card=4,
        payments_per_user=3,
    )
    data = DataFolder(spark, awkward_dir)
    payments = brute_rules.get_valid_payments(read_table_rows(awkward_dir, "payments"))
    expected = brute_rules.all_alarms(
        payments, read_table_rows(awkward_dir, "card_profiles"), thresholds
    )
    assert {alarm["alarm_type"] for alarm in expected} == set(schemas.ALARM_TYPES)
    alarms_df = Detector.of(limits=thresholds).alarms(
        data.valid_payments(), data.rule_memory()
    )
    assert_same_rows(collect_non_null_fields(alarms_df), expected)


@pytest.mark.parametrize("size", [{"window_size": 1}, {"window_step": 0}])
def test_rejects_invalid_window_size_or_step(size):
    with pytest.raises(ValueError, match="must be at least"):
        Thresholds(**size)


def test_custom_rule_runs_alongside_built_in_rules(spark):
    value = col("value")
    same_amount_rule = Rule(
        value == col("previous.value"), {"twice": value}, History.PREVIOUS
    )
    rules = {
        **Detector.of([schemas.NEGATIVE_TRANSACTION]).card_rules,
        "SameAmount": same_amount_rule,
    }
    payments = [
        make_payment(1, value=-5.0),
        make_payment(2, value=7.0),
        make_payment(3, value=7.0),
    ]
    alarms_df = Detector(rules).alarms(create_input_df(spark, "payments", payments))
    assert sorted(
        alarms_df.select("seq", "alarm_type", "value", "twice").collect()
    ) == [
        (1, schemas.NEGATIVE_TRANSACTION, -5.0, None),
        (3, "SameAmount", None, 7.0),
    ]


def test_event_time_replay_reports_order_dependent_alarms(spark, data_dir):
    by_arrival = brute_rules.get_valid_payments(read_table_rows(data_dir, "payments"))
    by_event_time = sorted(by_arrival, key=lambda payment: payment["ts"])
    key_columns = ("payment_seq", "alarm_type", "card_id")

    def get_alarm_keys(payments):
        alarms = brute_rules.all_alarms(
            payments, read_table_rows(data_dir, "card_profiles")
        )
        return {tuple(alarm[column] for column in key_columns) for alarm in alarms}

    arrival_keys = get_alarm_keys(by_arrival)
    expected = [
        dict(
            zip(key_columns, key),
            found_in="arrival" if key in arrival_keys else "event_time",
        )
        for key in arrival_keys ^ get_alarm_keys(by_event_time)
    ]
    assert_same_rows(event_time_replay(spark, data_dir), expected)
