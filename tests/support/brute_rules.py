"""Brute-force reference for the ten rules, evaluating each payment against its key's full history."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise, takewhile
from operator import add, itemgetter

from cardwatch import schemas
from cardwatch.operators.validation import PAYMENT_FIELDS
from cardwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def is_finite(value) -> bool:
    return value is not None and (not isinstance(value, float) or math.isfinite(value))


def get_valid_payments(payments: Iterable[dict]) -> list[dict]:
    """Return the valid payments in arrival order."""
    valid = [
        payment
        for payment in payments
        if all(is_finite(payment[name]) for name in PAYMENT_FIELDS)
    ]
    return sorted(valid, key=itemgetter("seq"))


def group_by_key(rows: Iterable[dict], key: str) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def km_between(origin: dict, destination: dict) -> float:
    def to_unit_vector(location: dict) -> tuple:
        lat = math.radians(location["latitude"])
        lon = math.radians(location["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(1.0, math.dist(to_unit_vector(origin), to_unit_vector(destination)) / 2)
        )
    )


def all_alarms(
    payments: list[dict],
    profiles: Iterable[dict] = (),
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> list[dict]:
    """Return all alarms, with rule-specific details, for valid payments given in arrival order."""
    profiles_by_card = {profile["card_id"]: profile for profile in profiles}
    alarms = []
    for card_id, key_payments in group_by_key(payments, "card_id").items():
        profile = profiles_by_card.get(card_id, {})
        for count in range(1, len(key_payments) + 1):
            history = key_payments[:count]
            alarms += _check_threshold_rules(history[-1], limits)
            alarms += _check_pair_rules(*history[-2:], limits) if count > 1 else ()
            alarms += _check_block_rules(history, limits)
            alarms += _check_window_rules(history, profile.get("avg_value"), limits)
            alarms += _check_burst_rule(history, profile.get("last_ts"), limits)
    for key_payments in group_by_key(payments, "user_id").values():
        alarms += _check_multi_card_rule(key_payments, limits)
    return alarms


def _make_alarm(payment: dict, alarm_type: str, **details) -> dict:
    common = {
        "seq": payment["seq"],
        "payment_seq": payment["seq"],
        "card_id": payment["card_id"],
    }
    return common | {"alarm_type": alarm_type, "alarm_time": payment["ts"]} | details


def _check_threshold_rules(payment: dict, limits: Thresholds) -> Iterator[dict]:
    value = payment["value"]
    available_limit = payment["available_limit"]
    if value < limits.negative_below:
        yield _make_alarm(payment, schemas.NEGATIVE_TRANSACTION, value=value)
    if value >= limits.very_high_value:
        yield _make_alarm(payment, schemas.VERY_HIGH_VALUE, value=value)
    if available_limit <= limits.exhausted_limit:
        yield _make_alarm(
            payment, schemas.LIMIT_EXCEEDED, value=value, card_limit=available_limit
        )


def _check_pair_rules(
    previous: dict, current: dict, limits: Thresholds
) -> Iterator[dict]:
    seconds = (current["ts"] - previous["ts"]).total_seconds()
    km = km_between(previous, current)
    times = {
        "previous_transaction_time": previous["ts"],
        "current_transaction_time": current["ts"],
    }
    values = {"previous_value": previous["value"], "current_value": current["value"]}
    if seconds < limits.rapid_seconds:
        yield _make_alarm(current, schemas.RAPID_TRANSACTIONS, **times)
    if seconds < limits.pin_seconds and max(values.values()) < limits.pin_value:
        yield _make_alarm(current, schemas.PIN_AVOIDANCE, **times, **values)
    if seconds > 0 and km / seconds * 3600 >= limits.travel_kmh:
        yield _make_alarm(
            current,
            schemas.IMPOSSIBLE_TRAVEL,
            current_lat=current["latitude"],
            current_lon=current["longitude"],
            previous_lat=previous["latitude"],
            previous_lon=previous["longitude"],
            time_diff_sec=seconds,
            **_compute_travel_metrics(km, seconds),
        )


def _compute_travel_metrics(km: float, seconds: float) -> dict:
    return {
        "distance_km": round(km, 2),
        "estimated_speed_kmh": round(km / seconds * 3600, 2),
    }


def _check_block_rules(history: list[dict], limits: Thresholds) -> Iterator[dict]:
    low_count = sum(
        payment["value"] < limits.pin_value for payment in history[-limits.block_size :]
    )
    if len(history) % limits.block_size == 0 and low_count >= limits.low_count:
        yield _make_alarm(history[-1], schemas.MANY_NO_PIN, low_count=low_count)


def _check_window_rules(
    history: list[dict], profile_mean: float | None, limits: Thresholds
) -> Iterator[dict]:
    window_ends = range(limits.window_size, len(history) + 1, limits.window_step)
    if len(history) not in window_ends:
        return
    *prior_windows, current_window = [
        history[end - limits.window_size : end] for end in window_ends
    ]
    amounts = [
        [payment["value"] for payment in window if payment["value"] >= 0]
        for window in prior_windows
    ]
    means = [profile_mean] + [
        reduce(add, values) / len(values) for values in amounts if values
    ]
    for payment in current_window if is_finite(means[-1]) else ():
        if payment["value"] >= limits.average_factor * means[-1]:
            details = {
                "payment_seq": payment["seq"],
                "alarm_time": payment["ts"],
                "value": payment["value"],
            }
            yield _make_alarm(
                history[-1], schemas.TEN_TIMES_AVERAGE, average=means[-1], **details
            )


def _check_burst_rule(
    history: list[dict], profile_last_ts, limits: Thresholds
) -> Iterator[dict]:
    timestamps = filter(
        None, [profile_last_ts, *(payment["ts"] for payment in history)]
    )
    recent_timestamps = sorted(timestamps)[-limits.times_per_card :]
    intervals = [
        (later, (later - earlier).total_seconds())
        for earlier, later in pairwise(recent_timestamps)
    ]
    dormant_indices = [
        index
        for index, (_, gap) in enumerate(intervals)
        if gap > limits.dormant_seconds
    ]
    if dormant_indices:
        (start, _), *following = intervals[dormant_indices[0] :]
        burst_size = 1 + len(
            list(
                takewhile(
                    lambda interval: interval[1] <= limits.burst_seconds, following
                )
            )
        )
        if burst_size >= limits.burst_count:
            details = {
                "alarm_time": start,
                "burst_start": start,
                "transactions_in_burst": burst_size,
            }
            yield _make_alarm(history[-1], schemas.DORMANT_CARD_ACTIVITY, **details)


def _check_multi_card_rule(payments: list[dict], limits: Thresholds) -> Iterator[dict]:
    by_time, history_start = itemgetter("ts"), 0
    for index, payment in enumerate(payments):
        recent = sorted(payments[history_start:index], key=by_time)[
            -limits.payments_per_user :
        ]
        candidates = [
            (
                other,
                km_between(other, payment),
                abs((payment["ts"] - other["ts"]).total_seconds()),
            )
            for other in sorted([*recent, payment], key=by_time)[:-1]
            if other["card_id"] != payment["card_id"] and other["ts"] != payment["ts"]
        ]
        violations = [
            trip
            for trip in candidates
            if trip[1] / trip[2] * 3600 >= limits.multi_card_kmh
        ]
        if violations:
            (other, km, seconds), history_start = violations[0], index + 1
            yield _make_alarm(
                payment,
                schemas.MULTI_CARD_DISTANCE,
                user_id=payment["user_id"],
                card_id_2=other["card_id"],
                lat1=payment["latitude"],
                lon1=payment["longitude"],
                lat2=other["latitude"],
                lon2=other["longitude"],
                time_diff_seconds=seconds,
                **_compute_travel_metrics(km, seconds),
            )
