"""Brute-force reference dashboards, computed from decoded payments and alarms in log order."""

from collections import Counter, deque
from datetime import timedelta
from statistics import fmean

from tests.support.brute_rules import group_by_key


def card_summaries(
    payments: list[dict], known_card_ids: set[int], capacity: int
) -> list[dict]:
    summaries = []
    for card_id, card_payments in group_by_key(payments, "card_id").items():
        recent_payments = card_payments[-capacity:]
        hours = Counter(payment["ts"].hour for payment in recent_payments)
        hour_counts = [hours[hour] for hour in range(24)]
        card_stats = {
            "last_limit": recent_payments[-1]["available_limit"],
            "hour_counts": hour_counts,
        }
        if card_id in known_card_ids:
            summaries.append(
                {
                    "card_id": card_id,
                    **card_stats,
                    **_summarize_payments(recent_payments),
                }
            )
    return summaries


def user_summaries(
    payments: list[dict], users: list[dict], capacity: int
) -> list[dict]:
    by_card = group_by_key(payments, "card_id")
    summaries = []
    for user in users:
        if user["cards"] is not None:
            cards = set(user["cards"])
            recent_payments = [
                payment for card_id in cards for payment in by_card[card_id][-capacity:]
            ]
            dates = {payment["ts"].date() for payment in recent_payments}
            user_stats = {"n_cards": len(cards), "multi_day": len(dates) > 1}
            summaries.append(
                {
                    "user_id": user["user_id"],
                    **user_stats,
                    **_summarize_payments(recent_payments),
                }
            )
    return summaries


def timelines(
    payments: list[dict], alarms: list[dict], known_card_ids: set[int], capacity: int
) -> list[dict]:
    log = sorted(
        payments + alarms, key=lambda event: (event["msg_seq"], event.get("item_pos"))
    )
    output_columns = (
        "msg_seq",
        "item_pos",
        "card_id",
        "ts",
        "value",
        "available_limit",
    )
    rows = []
    for card_id, events in group_by_key(log, "card_id").items():
        recent_payments, alarm_type_by_seq = (
            _replay_events(events, capacity) if card_id in known_card_ids else ((), {})
        )
        rows += [
            {name: payment[name] for name in output_columns}
            | {
                "flag": int(payment["seq"] in alarm_type_by_seq),
                "alarm_type": alarm_type_by_seq.get(payment["seq"]),
            }
            for payment in recent_payments
        ]
    return rows


def _replay_events(events: list[dict], capacity: int) -> tuple[deque, dict]:
    recent_payments = deque(maxlen=capacity)
    recent_alarms = deque(maxlen=capacity)
    alarm_type_by_seq = {}
    for event in events:
        is_alarm = "alarm_time" in event
        pairs = (
            [(p, event) for p in recent_payments]
            if is_alarm
            else [(event, a) for a in recent_alarms]
        )
        matches = [
            (p, a)
            for p, a in pairs
            if abs(p["ts"] - a["alarm_time"]) < timedelta(seconds=1)
        ]
        for payment, alarm in matches[:1]:
            alarm_type_by_seq[payment["seq"]] = alarm["alarm_type"]
            if not is_alarm:
                recent_alarms.remove(alarm)
        (recent_alarms if is_alarm else recent_payments).append(event)
    return recent_payments, alarm_type_by_seq


def _summarize_payments(payments: list[dict]) -> dict:
    return {
        "n_payments": len(payments),
        "n_anomalies": sum(payment["anomaly"] is True for payment in payments),
        "first_ts": min((payment["ts"] for payment in payments), default=None),
        "last_ts": max((payment["ts"] for payment in payments), default=None),
        "centre_lat": (
            fmean(payment["latitude"] for payment in payments) if payments else None
        ),
        "centre_lon": (
            fmean(payment["longitude"] for payment in payments) if payments else None
        ),
    }
