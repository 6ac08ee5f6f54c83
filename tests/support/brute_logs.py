"""Brute-force reference implementations of the broker log jobs."""

import math
from datetime import datetime, timedelta
from operator import itemgetter
from statistics import fmean

from cardwatch import schemas
from tests.support import brute_decoding, brute_rules
from tests.support.brute_rules import group_by_key


def merge_deliveries(deliveries: list[dict]) -> list[dict]:
    get_dedup_key = itemgetter("topic", "partition_id", "msg_offset")
    deliveries_by_key = group_by_key(
        [row | {"place": get_dedup_key(row)} for row in deliveries], "place"
    )
    deduplicated = []
    for key in sorted(deliveries_by_key):
        first_delivery = min(deliveries_by_key[key], key=itemgetter("record_id"))
        order_time = first_delivery["appended_at"]
        n_missing = 0
        if deduplicated and get_dedup_key(deduplicated[-1])[:2] == key[:2]:
            order_time = max(order_time, deduplicated[-1]["order_time"])
            n_missing = (
                first_delivery["msg_offset"] - deduplicated[-1]["msg_offset"] - 1
            )
        del first_delivery["place"]
        counts = {"n_deliveries": len(deliveries_by_key[key]), "n_missing": n_missing}
        deduplicated.append(first_delivery | counts | {"order_time": order_time})
    deduplicated.sort(key=lambda row: (row["order_time"], get_dedup_key(row)))
    return [row | {"msg_seq": msg_seq} for msg_seq, row in enumerate(deduplicated, 1)]


def user_maps(payments: list[dict], users: list[dict], capacity: int) -> list[dict]:
    by_card = group_by_key(payments, "card_id")
    rows = []
    for user in users:
        recent_payments = [
            payment
            for card in set(user["cards"] or ())
            for payment in by_card[card][-capacity:]
        ]
        binned_payments = [
            payment
            | {
                "cell": (
                    math.floor(payment["latitude"] * 10),
                    math.floor(payment["longitude"] * 10),
                )
            }
            for payment in recent_payments
            if abs(payment["latitude"]) <= 90 and abs(payment["longitude"]) <= 180
        ]
        rows += [
            {
                "user_id": user["user_id"],
                **dict(zip(("cell_lat", "cell_lon"), cell)),
                "n_payments": len(cell_payments),
                "n_cards": len({payment["card_id"] for payment in cell_payments}),
                "centre_lat": fmean(payment["latitude"] for payment in recent_payments),
                "centre_lon": fmean(
                    payment["longitude"] for payment in recent_payments
                ),
            }
            for cell, cell_payments in group_by_key(binned_payments, "cell").items()
        ]
    return rows


def detect_with_updates(
    log: list[dict], cards: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Replay the log and return the alarms and each card's final `avg_value` and `last_ts`."""
    payments = brute_decoding.live_payments(log)
    fields = ("card_id", "avg_value", "last_ts")
    profiles = {
        card["card_id"]: {name: card[name] for name in fields} for card in cards
    }
    initial_profiles = []
    history_by_card = {}
    baselines = {}
    alarms = []
    for event in sorted(
        payments + brute_decoding.profile_writes(log), key=itemgetter("seq")
    ):
        card_id = event["card_id"]
        profile = profiles.setdefault(
            card_id, dict.fromkeys(fields) | {"card_id": card_id}
        )
        if "ts" not in event:
            profile.update({name: event[name] for name in fields})
            continue
        if card_id not in history_by_card:
            initial_profiles.append(dict(profile))
            profile["last_ts"] = event["ts"]
        history_by_card.setdefault(card_id, []).append(event)
        if (
            len(history_by_card[card_id]) >= 20
            and len(history_by_card[card_id]) % 10 == 0
        ):
            window = history_by_card[card_id][-20:]
            baseline = baselines[card_id] = (
                baselines.get(card_id) or profile["avg_value"]
            )
            base_alarm = event | {
                "alarm_type": schemas.TEN_TIMES_AVERAGE,
                "average": baseline,
            }
            outliers = (
                p
                for p in window
                if baseline is not None and p["value"] >= 10 * baseline
            )
            alarms += [
                base_alarm | {"alarm_time": payment["ts"]} for payment in outliers
            ]
            if non_negative_amounts := [
                payment["value"] for payment in window if payment["value"] >= 0
            ]:
                baselines[card_id] = profile["avg_value"] = fmean(non_negative_amounts)
    rule_alarms = brute_rules.all_alarms(payments, initial_profiles)
    alarms += [
        alarm
        for alarm in rule_alarms
        if alarm["alarm_type"] != schemas.TEN_TIMES_AVERAGE
    ]
    return alarms, list(profiles.values())


def max_matching_size(
    internal_times: list[datetime], external_times: list[datetime]
) -> int:
    """Return the size of a maximum bipartite matching, computed with augmenting paths."""
    matches = {}

    def try_augment(internal_idx: int, visited: set[int]) -> bool:
        for external_idx, time in enumerate(external_times):
            if (
                abs(time - internal_times[internal_idx]) < timedelta(seconds=1)
                and external_idx not in visited
            ):
                visited.add(external_idx)
                if external_idx not in matches or try_augment(
                    matches[external_idx], visited
                ):
                    matches[external_idx] = internal_idx
                    return True
        return False

    return sum(
        try_augment(internal_idx, set()) for internal_idx in range(len(internal_times))
    )
