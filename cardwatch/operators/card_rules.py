"""The nine per-card rules, defined as column expressions over a payment and its card's history."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    col,
    concat,
    get,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    transform,
    when,
)

from cardwatch import schemas
from cardwatch.functions import geo
from cardwatch.functions.times import SECOND
from cardwatch.operators.card_history import (
    History,
    km_from_previous,
    seconds_since_previous,
)
from cardwatch.thresholds import Thresholds


@dataclass(frozen=True)
class Rule:
    """An alarm condition on incoming payments, and the details to report when it fires.

    By default an alarm refers to the incoming payment. If `about` is set to an array of payments,
    one alarm is emitted per element. `details` can reference the flagged payment as `subject`.
    The alarm time is the subject's timestamp unless `alarm_time` is set.
    """

    fires: Column
    details: Mapping[str, Column] = field(default_factory=dict)
    needs: History = History.NONE
    about: Column | None = None
    alarm_time: Column | None = None


def negative_transaction(limits: Thresholds) -> Rule:
    return Rule(col("value") < limits.negative_below, {"value": col("value")})


def very_high_value(limits: Thresholds) -> Rule:
    return Rule(col("value") >= limits.very_high_value, {"value": col("value")})


def limit_exceeded(limits: Thresholds) -> Rule:
    available = col("available_limit")
    return Rule(
        available <= limits.exhausted_limit,
        {"value": col("value"), "card_limit": available},
    )


def rapid_transactions(limits: Thresholds) -> Rule:
    """Flag rapid payments. The time gap is signed, so late or resent payments are always flagged."""
    return Rule(
        seconds_since_previous() < limits.rapid_seconds,
        _transaction_time_details(),
        History.PREVIOUS,
    )


def pin_avoidance(limits: Thresholds) -> Rule:
    """Detect two payments in quick succession that are both below the PIN threshold."""
    values = {"previous_value": col("previous.value"), "current_value": col("value")}
    both_below_pin = greatest(*values.values()) < limits.pin_value
    within_interval = seconds_since_previous() < limits.pin_seconds
    return Rule(
        both_below_pin & within_interval,
        _transaction_time_details() | values,
        History.PREVIOUS,
    )


def impossible_travel(limits: Thresholds) -> Rule:
    km = km_from_previous()
    seconds = seconds_since_previous()
    speed = geo.speed_kmh(km, seconds)
    details = {
        "current_lat": col("latitude"),
        "current_lon": col("longitude"),
        "previous_lat": col("previous.latitude"),
        "previous_lon": col("previous.longitude"),
        "distance_km": F.round(km, 2),
        "time_diff_sec": seconds,
        "estimated_speed_kmh": F.round(speed, 2),
    }
    return Rule(speed >= limits.travel_kmh, details, History.PREVIOUS)


def many_no_pin(limits: Thresholds) -> Rule:
    low_count = array_size(
        F.filter("block_values", lambda value: value < limits.pin_value)
    )
    return Rule(low_count >= limits.low_count, {"low_count": low_count}, History.BLOCK)


def ten_times_average(limits: Thresholds) -> Rule:
    """Flag payments of at least `average_factor` times the baseline.

    Windows overlap, so one payment can be reported twice, against different baselines.
    """
    threshold = limits.average_factor * col("baseline")
    return Rule(
        fires=array_max("window_values") >= threshold,
        details={"value": col("subject.value"), "average": col("baseline")},
        needs=History.WINDOW,
        about=F.filter(
            "window_payments", lambda payment: payment["value"] >= threshold
        ),
    )


def dormant_card_activity(limits: Thresholds) -> Rule:
    """A burst after a long pause; it is reported on every arrival while the pause is remembered."""
    times = [get("times", index) for index in range(limits.times_per_card)]
    # Iterate from newest to oldest. `run_length` counts the closely spaced payments starting at
    # `later`. Each dormant gap overrides the newer ones, so the oldest takes precedence.
    run_length = lit(1)
    start_micros = lit(None)
    burst_size = lit(None)
    for later, earlier in zip(times, times[1:]):
        gap = (later - earlier) / SECOND
        is_dormant = gap > limits.dormant_seconds
        start_micros = when(is_dormant, later).otherwise(start_micros)
        burst_size = when(is_dormant, run_length).otherwise(burst_size)
        run_length = when(gap <= limits.burst_seconds, run_length + 1).otherwise(1)
    burst_start = timestamp_micros(start_micros)
    return Rule(
        fires=burst_size >= limits.burst_count,
        details={"burst_start": burst_start, "transactions_in_burst": burst_size},
        needs=History.TIMES,
        alarm_time=burst_start,
    )


CARD_RULES: Mapping[str, Callable[[Thresholds], Rule]] = {
    schemas.NEGATIVE_TRANSACTION: negative_transaction,
    schemas.VERY_HIGH_VALUE: very_high_value,
    schemas.LIMIT_EXCEEDED: limit_exceeded,
    schemas.RAPID_TRANSACTIONS: rapid_transactions,
    schemas.PIN_AVOIDANCE: pin_avoidance,
    schemas.IMPOSSIBLE_TRAVEL: impossible_travel,
    schemas.MANY_NO_PIN: many_no_pin,
    schemas.TEN_TIMES_AVERAGE: ten_times_average,
    schemas.DORMANT_CARD_ACTIVITY: dormant_card_activity,
}


def apply_rules(history: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Evaluate `rules`, keyed by alarm type, in a single pass and return one row per alarm.

    The output columns are `seq` (the triggering payment), `payment_seq` (the flagged payment),
    `card_id`, `alarm_type`, `alarm_time`, and every rule's detail columns, which are null for
    other alarm types.
    """
    conditions = {
        f"_fires_{index}": rule.fires for index, rule in enumerate(rules.values())
    }
    alarm_arrays = [
        when(col(condition_col), _build_alarm_structs(alarm_type, rule)).otherwise(
            array()
        )
        for condition_col, (alarm_type, rule) in zip(conditions, rules.items())
    ]
    alarms = history.withColumns(conditions).select("*", inline(concat(*alarm_arrays)))

    alarm_time, details = col("subject.ts"), {}
    for alarm_type, rule in rules.items():
        is_type = col("alarm_type") == alarm_type
        for name, value in rule.details.items():
            details[name] = when(is_type, value).otherwise(details.get(name))
        if rule.alarm_time is not None:
            alarm_time = when(is_type, rule.alarm_time).otherwise(alarm_time)
    return alarms.select(
        "seq",
        col("subject.seq").alias("payment_seq"),
        "card_id",
        "alarm_type",
        alarm_time.alias("alarm_time"),
        *(value.alias(name) for name, value in details.items()),
    )


def _build_alarm_structs(alarm_type: str, rule: Rule) -> Column:
    def to_alarm_struct(payment: Column) -> Column:
        return struct(lit(alarm_type).alias("alarm_type"), payment.alias("subject"))

    if rule.about is None:
        return array(to_alarm_struct(struct("seq", "ts", "value")))
    return transform(rule.about, to_alarm_struct)


def _transaction_time_details() -> dict[str, Column]:
    return {
        "previous_transaction_time": col("previous.ts"),
        "current_transaction_time": col("ts"),
    }
