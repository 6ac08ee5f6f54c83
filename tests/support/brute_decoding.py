"""Reference decoders for messages and profile hashes, using the standard library JSON parser."""

import json
import math
import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from operator import itemgetter

_INVALID_JSON = object()
_AMOUNT_KEYS = ("value", "available_limit", "latitude", "longitude")


def decode_payments_and_rejects(
    messages: Iterable[dict],
) -> tuple[list[dict], list[dict]]:
    """Return payments and rejects in log order.

    A rejected item's `raw_text` uses the same format as `canonicalize_json`.
    """
    payments, rejects = [], []
    for msg_seq, payload, body in _parse_topic_payloads(messages, "Transactions"):
        if not isinstance(body, dict | list):
            rejects.append(_make_reject(msg_seq, 0, "bad_message", payload))
            continue
        items = body if isinstance(body, list) else [body]
        parsed_items = [*map(_parse_payment, items), None]
        n_accepted = parsed_items.index(None)
        for index, item in enumerate(items):
            if index < n_accepted:
                payments.append(
                    {"msg_seq": msg_seq, "item_pos": index + 1, **parsed_items[index]}
                )
            else:
                reason = "bad_item" if index == n_accepted else "after_bad_item"
                rejects.append(
                    _make_reject(msg_seq, index + 1, reason, json.dumps(item))
                )
    return payments, rejects


def live_payments(messages: Iterable[dict]) -> list[dict]:
    payments, _ = decode_payments_and_rejects(messages)
    return [
        payment | {"seq": (payment["msg_seq"], payment["item_pos"])}
        for payment in payments
    ]


def canonicalize_json(json_text: str) -> str:
    return json.dumps(json.loads(json_text))


def alarms(messages: Iterable[dict]) -> list[dict]:
    rows = []
    for msg_seq, _, body in _parse_topic_payloads(messages, "Alarms"):
        required = {
            "msg_seq": msg_seq,
            "card_id": _parse_integer(_get_field(body, "card_id")),
            "alarm_time": _parse_timestamp(
                _parse_number(_get_field(body, "alarm_time"))
            ),
            "alarm_type": _match_type_or_none(_get_field(body, "alarm_type"), str),
        }
        location = _get_field(body, "current_location")
        details = {
            "value": _parse_number(_get_field(body, "value")),
            "distance_km": _parse_number(_get_field(body, "distance_km")),
            "current_lat": _parse_number(_get_field(location, "lat")),
            "current_lon": _parse_number(_get_field(location, "lon")),
            "card_id_2": _parse_integer(_get_field(body, "card_id_2")),
        }
        if None not in required.values():
            rows.append(required | details)
    return rows


def profile_writes(messages: list[dict]) -> list[dict]:
    writes = [
        {
            "seq": (msg_seq, 0),
            "card_id": _parse_integer(_get_field(body, "card_id")),
            "avg_value": _parse_number(_get_field(body, "avg_value")),
            "last_ts": _parse_timestamp(
                _parse_number(_get_field(body, "last_transaction_time"))
            ),
        }
        for msg_seq, _, body in _parse_topic_payloads(messages, "Profiles")
    ]
    return [write for write in writes if None not in write.values()]


def cards(store: Iterable[dict]) -> list[dict]:
    decimal_fields = ("avg_value", "std_dev", "available_limit", "last_lat", "last_lon")
    return [
        {"card_id": card_id, "credit_limit": _parse_decimal_text(entries.get("limit"))}
        | {name: _parse_decimal_text(entries.get(name)) for name in decimal_fields}
        | {
            name: _parse_integer_text(entries.get(name))
            for name in ("user_id", "transaction_count")
        }
        | {
            "last_ts": _parse_timestamp(
                _parse_decimal_text(entries.get("last_transaction_time"))
            )
        }
        for card_id, entries in _get_store_hashes(store, "card")
    ]


def users(store: Iterable[dict]) -> list[dict]:
    rows = []
    for user_id, entries in _get_store_hashes(store, "user"):
        card_ids = _match_type_or_none(_try_parse_json(entries.get("cards")), list)
        is_valid = card_ids is not None and None not in map(_parse_integer, card_ids)
        location = {
            name: _parse_decimal_text(entries.get(name))
            for name in ("last_lat", "last_lon")
        }
        rows.append(
            {"user_id": user_id, "cards": card_ids if is_valid else None, **location}
        )
    return rows


def _parse_topic_payloads(messages: Iterable[dict], topic: str) -> list[tuple]:
    sorted_messages = sorted(
        (row for row in messages if row["topic"] == topic), key=itemgetter("msg_seq")
    )
    return [
        (row["msg_seq"], row["payload"], _try_parse_json(row["payload"]))
        for row in sorted_messages
    ]


def _get_store_hashes(store: Iterable[dict], key_prefix: str) -> list[tuple[int, dict]]:
    key_matches = [
        (re.fullmatch(rf"{key_prefix}:(0|[1-9][0-9]*)", row["store_key"]), row)
        for row in store
    ]
    hashes = [
        (int(match[1]), dict(row["entries"]))
        for match, row in key_matches
        if match and row["entries"]
    ]
    return [(entity_id, entries) for entity_id, entries in hashes if entity_id < 2**63]


def _make_reject(
    msg_seq: int, item_pos: int, reason: str, raw_text: str | None
) -> dict:
    return {
        "msg_seq": msg_seq,
        "item_pos": item_pos,
        "reason": reason,
        "raw_text": raw_text,
    }


def _parse_payment(item) -> dict | None:
    fields = {"ts": _parse_timestamp(_parse_number(_get_field(item, "timestamp")))}
    fields |= {key: _parse_number(_get_field(item, key)) for key in _AMOUNT_KEYS}
    fields |= {
        key: _parse_integer(_get_field(item, key)) for key in ("card_id", "user_id")
    }
    labels = {
        "anomaly": _match_type_or_none(_get_field(item, "anomaly"), bool),
        "anomaly_type": _match_type_or_none(_get_field(item, "anomaly_type"), str),
    }
    return None if None in fields.values() else fields | labels


def _try_parse_json(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return _INVALID_JSON


def _get_field(body, key: str):
    return body.get(key) if isinstance(body, dict) else None


def _match_type_or_none(value, expected_type: type):
    return value if type(value) is expected_type else None


def _parse_number(value) -> float | None:
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def _parse_integer(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _parse_timestamp(seconds: float | None) -> datetime | None:
    if seconds is None or not 0 <= seconds < 253402300800:
        return None
    micros = round(Decimal(seconds) * 10**6)
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def _parse_decimal_text(text: str | None) -> float | None:
    is_decimal = text and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return _parse_number(float(text)) if is_decimal else None


def _parse_integer_text(text: str | None) -> int | None:
    return (
        _parse_integer(int(text))
        if text and re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII)
        else None
    )
