"""A small synthetic dataset in which nearly every row is a boundary case or deliberately invalid."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from cardwatch import schemas
from tests.support.builders import (
    add_table_file,
    at,
    make_message,
    make_payment,
    wire_fields,
)

FLEET_CARD = 2**40
_CARDS = [FLEET_CARD + offset for offset in range(12)]
_USERS = [2**35 + offset for offset in range(5)]
_MONTH = 2_592_000
_GAPS = [
    0,
    0,
    1e-6,
    0.5,
    0.999999,
    1,
    9.999999,
    10,
    60,
    299.999999,
    300,
    3600,
    3600.000001,
    86400,
]
_VALUES = [
    -5.0,
    -0.0,
    0.0,
    0.1,
    12.3,
    95.0,
    99.99,
    100.0,
    150.7,
    1000.0,
    9999.99,
    10000.0,
]
_LIMITS = [-3.0, 0.0, 0.001, 0.0011, 250.0, 400.7, 5000.0]
_PLACES = [
    *[(50.061, 19.937)] * 8,
    (50.072, 19.941),
    (50.08, 19.925),
    (50.3, 20.4),
    (-0.004, -0.004),
    (0.0, 0.0),
    (-16.5, 179.995),
    (-16.5, -179.995),
    (89.99, 12.0),
    (139.7, 35.7),
]
_SCENARIOS = ["high_value", "HIGH_VALUE", "pin_avoidance ", " ", "Éclair", None]
_ALARM_TYPES = [
    *schemas.THRESHOLD_ALARMS,
    "limitexceeded",
    "LimitExceeded ",
    "Żuraw",
    "",
]
_NUMBER_TEXTS = [*"12.5 1e2 -.5 +3. 0 n/a nan 1,5 1e999 4d".split(), " 7 ", "", None]


def write_edge_case_folder(folder: Path, seed: int = 1) -> str:
    """Write each table to two files in random row order, so nothing can rely on file order."""
    rng = random.Random(seed)
    for name, rows in generate_edge_case_tables(seed).items():
        rows = rng.sample(rows, len(rows))
        add_table_file(folder, name, rows[::2])
        add_table_file(folder, name, rows[1::2])
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables, with rows in arrival order."""
    rng = random.Random(seed)
    payments = _generate_payments(rng, 1100)
    archived_payments = payments[:700]
    live_payments = payments[700:]
    messages = _generate_messages(rng, live_payments)
    return {
        "payments": archived_payments,
        "topic_messages": messages,
        "profile_store": _generate_profile_store(rng),
        "card_profiles": _cards(rng),
        "user_profiles": _users(),
        "alarm_feed": _generate_alarm_feed(rng, archived_payments),
        "card_applications": _generate_applications(rng),
        "watch_requests": _generate_requests(rng),
        "towns": _generate_towns(),
        "broker_log": _generate_deliveries(rng, messages),
    }


def _get_cardholder_id(card_id: int) -> int:
    return _USERS[card_id % 3]


def _generate_payments(rng: random.Random, count: int) -> list[dict]:
    rows, elapsed_seconds = [], 0.0
    for index in range(count):
        elapsed_seconds += (
            _MONTH + rng.choice([0, 1e-6, 7])
            if index % 170 == 169
            else rng.choice(_GAPS)
        )
        lateness = rng.choice([*_GAPS, 2 * _MONTH]) if rng.random() < 0.1 else 0
        card_id = FLEET_CARD if rng.random() < 0.45 else rng.choice(_CARDS)
        latitude, longitude = rng.choice(_PLACES)
        only_refunds = 200 <= index < 420
        row = make_payment(
            2**33 + 3 * index,
            elapsed_seconds - lateness,
            value=(
                -1.0 if only_refunds and card_id == FLEET_CARD else rng.choice(_VALUES)
            ),
            card_id=card_id,
            user_id=(
                _get_cardholder_id(card_id)
                if rng.random() < 0.95
                else rng.choice(_USERS)
            ),
            available_limit=rng.choice(_LIMITS),
            latitude=latitude,
            longitude=longitude,
            anomaly=rng.choice([True, False, False, None]),
            anomaly_type=rng.choice(_SCENARIOS),
        )
        if rows and rng.random() < 0.06:
            row = rng.choice([rows[-1], rng.choice(rows)]) | {
                "seq": row["seq"],
                "anomaly": None,
            }
        elif rng.random() < 0.05:
            row[rng.choice(["value", "available_limit", "latitude", "longitude"])] = (
                rng.choice([None, math.nan, math.inf, -math.inf])
            )
        elif rng.random() < 0.03:
            row[rng.choice(["ts", "card_id", "user_id"])] = None
        rows.append(row)
    return rows


def _jitter_timestamp(rng: random.Random, payment: dict):
    offset = rng.choice([0, 0, 0, 0.4, -0.999999, 0.999999, 1, -1, 5000])
    return payment["ts"] and payment["ts"] + timedelta(seconds=offset)


def _generate_messages(rng: random.Random, payments: list[dict]) -> list[dict]:
    payloads, position = [], 0
    while position < len(payments):
        items = list(
            map(wire_fields, payments[position : position + rng.choice([1, 1, 4])])
        )
        payloads.append(
            (items[0] if len(items) == 1 else items, schemas.TRANSACTIONS_TOPIC)
        )
        position += len(items)
        while rng.random() < 0.5:
            payment = rng.choice(payments[max(0, position - 30) : position + 30])
            alarm_time = _jitter_timestamp(rng, payment)
            alarm = {
                "alarm_time": alarm_time and alarm_time.timestamp(),
                "card_id": payment["card_id"],
            }
            alarm["alarm_type"] = rng.choice(_ALARM_TYPES)
            payloads.append((alarm, schemas.ALARMS_TOPIC))
        if rng.random() < 0.1:
            bad_payload = rng.choice(
                [None, "", "{}", "[]", "zażółć", json.dumps(items)[:-3]]
            )
            payloads.append(
                (bad_payload, rng.choice(["Transactions", "Alarms", "transactions"]))
            )
    return [make_message(2 * index, *payload) for index, payload in enumerate(payloads)]


def _generate_profile_store(rng: random.Random) -> list[dict]:
    store = dict.fromkeys(["card:007", "CARD:7", "card:7:old"], {"id": "7"}) | {
        "card:8": {}
    }
    store |= {
        f"card:{2**63}": {"id": "0"},
        "card:9\n": {"id": "9"},
        "card:0": {"limit": "1"},
    }
    for card_id in _CARDS[:-2]:
        numeric_fields = [
            "user_id",
            "avg_value",
            "std_dev",
            "limit",
            "last_lat",
            "transaction_count",
        ]
        store[f"card:{card_id}"] = {
            field: rng.choice(_NUMBER_TEXTS) for field in numeric_fields
        } | {
            "last_transaction_time": rng.choice(
                ["1735689600.1234567", "1.7e9", "1.7e12", "-1"]
            )
        }
    card_lists = [
        str(_CARDS[:5]),
        str([FLEET_CARD] * 2 + [_CARDS[-1], 5]),
        " [ ] ",
        "[1,null]",
        "7",
    ]
    card_lists += [
        "[1.0]",
        '["1"]',
        "[1] x",
        "[1],[2]",
        f"[{2**63}]",
        "[[1]]",
        "[true]",
        "[",
        None,
    ]
    for offset, cards in enumerate(card_lists):
        latitude = rng.choice(_NUMBER_TEXTS)
        store[f"user:{_USERS[0] + offset}"] = {"cards": cards, "last_lat": latitude}
    store[f"processor_user:{_USERS[0]}"] = {"cards": "[1]"}
    return [{"store_key": key, "entries": entries} for key, entries in store.items()]


def _cards(rng: random.Random) -> list[dict]:
    return [
        {
            "card_id": card_id,
            "user_id": rng.choice(
                [_get_cardholder_id(card_id), _get_cardholder_id(card_id), 77, None]
            ),
            "avg_value": rng.choice([10.0, 10.0, 0.0, -2.0, math.nan, math.inf, None]),
            "available_limit": rng.choice([*_LIMITS, math.nan, None]),
            "last_lat": rng.choice([50.0, None]),
            "last_ts": rng.choice(
                [*map(at, [-_MONTH, 1e-6 - _MONTH, -3 * _MONTH, 9e7]), None]
            ),
            "transaction_count": rng.choice([0, 12, None]),
        }
        for card_id in [*_CARDS[:-2], *range(90, 97)]
    ]


def _users() -> list[dict]:
    card_lists = [
        [FLEET_CARD, None, FLEET_CARD, _CARDS[2]],
        [_CARDS[3], FLEET_CARD, 5],
        None,
        [],
    ]
    return [
        {
            "user_id": user_id,
            "cards": cards,
            "last_lat": 50.0 if cards else None,
            "last_lon": 20.0,
        }
        for user_id, cards in zip([*_USERS[:2], _USERS[3], 88], card_lists)
    ]


def _generate_alarm_feed(rng: random.Random, payments: list[dict]) -> list[dict]:
    alarms = [
        {
            "alarm_seq": 5 * index,
            "alarm_time": _jitter_timestamp(rng, payment),
            "card_id": payment["card_id"],
            "alarm_type": rng.choice([*_ALARM_TYPES, None]),
            "card_id_2": rng.choice(_CARDS),
        }
        for index, payment in enumerate(rng.choices(payments, k=400))
    ]
    return alarms + rng.sample(alarms, 30)


def _generate_applications(rng: random.Random) -> list[dict]:
    applications = [
        {
            "application_seq": index,
            "card_id": rng.choice([*range(200, 208), FLEET_CARD, 5, None]),
            "user_id": rng.choice([*_USERS, None]),
            "avg_value": rng.choice([40.0, math.nan, None]),
            "credit_limit": rng.choice([1000.0, 2000.0, None]),
            "opened_at": rng.choice([at(index), None]),
        }
        for index in range(40)
    ]
    return applications + applications[-5:]


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "card_id": rng.choice([None, None, FLEET_CARD, _CARDS[1], _CARDS[-1]]),
            "user_id": rng.choice([None, None, None, 88, *_USERS]),
            "use_alarms": rng.choice([True, False, None]),
        }
        for request_id in range(50)
    ]


def _generate_towns() -> list[dict]:
    coordinates = [
        (50.06, 19.94),
        (50.06, 19.94),
        (50.31, 20.41),
        (-16.5, 179.9),
        (89.9, -170.0),
    ]
    coordinates += [(0.45, 0.0), (10.0, 10.0), (math.nan, 0.0)]
    return [
        {
            "town_id": 9 - index,
            "town_name": "Łąka",
            "latitude": latitude,
            "longitude": longitude,
        }
        for index, (latitude, longitude) in enumerate(coordinates)
    ]


def _generate_deliveries(rng: random.Random, messages: list[dict]) -> list[dict]:
    """Build a broker log with skewed partitions, tied or out-of-order timestamps and redeliveries."""
    rows = []
    for offset, message in enumerate(messages):
        topic_partition = {
            "topic": message["topic"],
            "partition_id": rng.choice([0, 0, 0, 7, 2**40]),
        }
        for payload in [message["payload"], "changed"][: rng.choice([1, 1, 1, 2])]:
            appended_at = at(offset // 4 + rng.choice([0, 0, 0, -9, 3]))
            rows.append(
                dict(
                    topic_partition,
                    msg_offset=offset,
                    appended_at=appended_at,
                    payload=payload,
                )
            )
    return [
        row | {"record_id": n}
        for n, row in zip(rng.sample(range(10**6), len(rows)), rows)
    ]
