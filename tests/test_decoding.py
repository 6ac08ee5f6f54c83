"""Tests for decoding messages and profile hashes. All payloads are synthetic and most are malformed."""

import json
import random

import pytest

from cardwatch import schemas
from cardwatch.jobs import ingestion
from cardwatch.plans import messages
from cardwatch.sources import decoding, profile_hashes
from cardwatch.sources.tables import read_files
from tests.support import brute_decoding
from tests.support.builders import (
    at,
    create_input_df,
    make_message,
    make_payment,
    wire_fields,
)
from tests.support.compare import assert_same_rows, rows_of, read_table_rows

VALID_PAYMENT_JSON = json.dumps(wire_fields(make_payment(1, 0.25)))
ALARM_JSON = json.dumps(
    {
        "alarm_time": 1735689600.5,
        "card_id": 7,
        "alarm_type": "X",
        "current_location": {"lat": 1.5},
    }
)
EDGE_CASE_VALUES = [
    *"null true false NaN Infinity -Infinity +Infinity -INF +INF -NaN".split(),
    *"1e999 -0 -0.0 5.0 5e0".split(),
    *"01 1. .5 +1 0x1F 9223372036854775807 9223372036854775808 -9223372036854775808".split(),
    *"0 -0.000001 1735689600000 253402300799 253402300800 1735689600.1234564 1.7356896e9".split(),
    *[
        '"5"',
        '"NaN"',
        '"true"',
        '""',
        '"~"',
        '"-INF +I"',
        r'"é\"\\"',
        r'"\q"',
        '"a\tb"',
        "'a'",
    ],
    *[
        "[]",
        "[1]",
        "{}",
        '{"lat": 2, "lat": "x", "lon": 3}',
        json.dumps('{"lat": 2}'),
        '"😀"',
    ],
]


def append_json_member(json_text: str, key: str, value: str) -> str:
    """Append a member to a JSON object, overriding any earlier occurrence of the key."""
    return f'{json_text[:-1]}, "{key}": {value}}}'


def corrupt_text(text: str, rng: random.Random) -> str:
    position = rng.randrange(len(text))
    inserted = rng.choice(
        ["", *'"\\{}[],: \n\t~0e-', "null", "NaN", "\x00", "\u2028", "/**/"]
    )
    return text[:position] + inserted + text[position + rng.choice([0, 1, 1, 5]) :]


def make_message_log(payloads, topic=schemas.TRANSACTIONS_TOPIC):
    return [make_message(seq, payload, topic) for seq, payload in enumerate(payloads)]


def canonicalize_rejects(rejects_df):
    return [
        (
            row | {"raw_text": brute_decoding.canonicalize_json(row["raw_text"])}
            if row["item_pos"]
            else row
        )
        for row in rows_of(rejects_df)
    ]


def assert_decodes_like_python(spark, payloads):
    log = make_message_log(payloads)
    items_df = decoding.decode_items(create_input_df(spark, "topic_messages", log))
    expected_payments, expected_rejects = brute_decoding.decode_payments_and_rejects(
        log
    )
    assert expected_payments and expected_rejects
    assert_same_rows(decoding.get_accepted_payments(items_df), expected_payments)
    assert_same_rows(
        canonicalize_rejects(decoding.get_rejected_items(items_df)), expected_rejects
    )


@pytest.mark.parametrize(
    ("payload", "outcomes"),
    [
        (VALID_PAYMENT_JSON, [(1, None)]),
        (f" [{VALID_PAYMENT_JSON},\n{VALID_PAYMENT_JSON}] ", [(1, None), (2, None)]),
        ("[]", []),
        ("{}", [(1, "bad_item")]),
        (
            f"[{VALID_PAYMENT_JSON}, 7, {VALID_PAYMENT_JSON}]",
            [(1, None), (2, "bad_item"), (3, "after_bad_item")],
        ),
        (f"{VALID_PAYMENT_JSON} {VALID_PAYMENT_JSON}", [(0, "bad_message")]),
        (None, [(0, "bad_message")]),
    ],
)
def test_rejects_items_from_first_invalid_item_onward(spark, payload, outcomes):
    items_df = decoding.decode_items(
        create_input_df(spark, "topic_messages", make_message_log([payload]))
    )
    assert sorted(items_df.select("item_pos", "reason").collect()) == outcomes


def test_edge_case_values_match_reference_for_every_key(spark):
    keys = [*json.loads(VALID_PAYMENT_JSON), "VALUE", "extra", r"\u0076alue"]
    objects = [
        append_json_member(VALID_PAYMENT_JSON, key, value)
        for key in keys
        for value in EDGE_CASE_VALUES
    ]
    assert_decodes_like_python(
        spark,
        objects
        + [f"[{VALID_PAYMENT_JSON}, {item}, {VALID_PAYMENT_JSON}]" for item in objects],
    )


def test_edge_case_payload_structures_match_reference(spark):
    payloads = [
        *[
            "",
            " ",
            "{bad",
            f"\ufeff{VALID_PAYMENT_JSON}",
            f"{VALID_PAYMENT_JSON},{VALID_PAYMENT_JSON}",
            f"[{VALID_PAYMENT_JSON},]",
            f"[[{VALID_PAYMENT_JSON}]]",
        ],
        *[
            f"[{VALID_PAYMENT_JSON}]]",
            f"[{VALID_PAYMENT_JSON}],[]",
            VALID_PAYMENT_JSON.replace('"', "'"),
            f'{VALID_PAYMENT_JSON}],"complete":true}}',
        ],
        *[
            json.dumps(VALID_PAYMENT_JSON),
            json.dumps([VALID_PAYMENT_JSON]),
            '{"value": "x", ' + VALID_PAYMENT_JSON[1:],
        ],
        append_json_member(VALID_PAYMENT_JSON, "receipt", json.dumps('ż"\\' * 50_000)),
    ]
    assert_decodes_like_python(
        spark, payloads + EDGE_CASE_VALUES + [f"[{item}]" for item in EDGE_CASE_VALUES]
    )


def test_fuzzed_messages_match_reference(spark):
    rng = random.Random(1)
    nested = append_json_member(
        VALID_PAYMENT_JSON, "terminal", r'{"name": "a \"b\"", "tags": [1, {"x": null}]}'
    )
    valid_payloads = [VALID_PAYMENT_JSON, nested, f"[{VALID_PAYMENT_JSON}, {nested}]"]
    assert_decodes_like_python(
        spark, [corrupt_text(rng.choice(valid_payloads), rng) for _ in range(5000)]
    )


def test_edge_case_alarms_are_accepted_or_quarantined(spark, tmp_path):
    rng = random.Random(1)
    keys = [*json.loads(ALARM_JSON), "value", "card_id_2"]
    payloads = [
        append_json_member(ALARM_JSON, key, value)
        for key in keys
        for value in EDGE_CASE_VALUES
    ]
    payloads += [
        None,
        f"[{ALARM_JSON}]",
        *(corrupt_text(ALARM_JSON, rng) for _ in range(1000)),
    ]
    log = make_message_log(payloads, schemas.ALARMS_TOPIC)
    expected = brute_decoding.alarms(log)
    alarms_df = ingestion.ingest_alarms(
        create_input_df(spark, "topic_messages", log), str(tmp_path)
    )
    assert_same_rows(alarms_df.select(*expected[0]), expected)
    assert read_files(spark, f"{tmp_path}/rejected_alarms").count() == len(log) - len(
        expected
    )


def test_timestamps_preserve_microsecond_precision(spark):
    log = make_message_log(
        [append_json_member(VALID_PAYMENT_JSON, "timestamp", "1735689600.0000016")]
    )
    (payment,) = rows_of(
        decoding.decode_valid_payments(create_input_df(spark, "topic_messages", log))
    )
    assert payment["ts"] == at(2e-6)


def test_ingested_log_matches_reference(spark, data_dir):
    log = read_table_rows(data_dir, "topic_messages")
    expected_payments, expected_rejects = brute_decoding.decode_payments_and_rejects(
        log
    )
    assert_same_rows(messages.ingest_transactions(spark, data_dir), expected_payments)
    assert_same_rows(
        canonicalize_rejects(messages.ingest_rejects(spark, data_dir)), expected_rejects
    )
    assert_same_rows(
        messages.ingest_alarms(spark, data_dir), brute_decoding.alarms(log)
    )


def test_loaded_profiles_match_reference(spark, data_dir):
    store = read_table_rows(data_dir, "profile_store")
    assert_same_rows(
        messages.load_card_profiles(spark, data_dir), brute_decoding.cards(store)
    )
    assert_same_rows(
        messages.load_user_profiles(spark, data_dir), brute_decoding.users(store)
    )


def test_rejects_json_injection_via_closing_brackets(spark):
    suffixes = [
        '],"x":[1',
        '],"x":[',
        f'],"more":[{VALID_PAYMENT_JSON}',
        '],"complete":[',
        '],"complete',
        "]}}",
    ]
    suffixes += [
        '],"complete":[]}}',
        '],"values":[',
        ']},"x":{"y":[',
        ']},"members":{"values":[',
    ]
    payloads = [
        prefix + suffix
        for prefix in (VALID_PAYMENT_JSON, f"[{VALID_PAYMENT_JSON}]")
        for suffix in suffixes
    ]
    assert_decodes_like_python(spark, [VALID_PAYMENT_JSON, *payloads])

    log = make_message_log(
        [ALARM_JSON + suffix for suffix in suffixes], schemas.ALARMS_TOPIC
    )
    alarms_df = decoding.decode_alarms(create_input_df(spark, "topic_messages", log))
    assert decoding.get_accepted_alarms(alarms_df).isEmpty()
    store = [
        {"store_key": f"user:{user_id}", "entries": {"cards": f"[1,2]{suffix}"}}
        for user_id, suffix in enumerate(["", *suffixes])
    ]
    users_df = profile_hashes.user_profiles(
        create_input_df(spark, "profile_store", store)
    )
    assert users_df.dropna(subset="cards").select("user_id", "cards").collect() == [
        (0, [1, 2])
    ]
