"""Tests for dashboards built from the raw log. Small capacities force point and alarm eviction."""

import random

import pytest
from pyspark.sql.functions import col

from cardwatch import schemas
from cardwatch.jobs.user_dashboards import write_user_dashboards
from cardwatch.operators import state_machine
from cardwatch.operators.alarm_board import build_board_timelines, update_boards
from cardwatch.plans import dashboards as queries
from cardwatch.plans.data_folder import DataFolder
from cardwatch.sources import decoding, kafka, profile_hashes
from cardwatch.sources.tables import read_files
from cardwatch.streaming.dashboards import keep_alarm_dashboards, keep_label_dashboards
from cardwatch.streaming.runner import StreamJob
from cardwatch.streaming.sinks import KeyedTable
from tests.support import brute_dashboards, brute_decoding
from tests.support.awkward import FLEET_CARD, generate_edge_case_tables
from tests.support.builders import (
    at,
    create_input_df,
    make_message,
    make_payment,
    wire_fields,
)
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.feeding import feed_in_batches

TABLES = generate_edge_case_tables()
LOG = {"topic_messages": TABLES["topic_messages"]}
PAYMENTS = brute_decoding.live_payments(TABLES["topic_messages"])
ALARMS = brute_decoding.alarms(TABLES["topic_messages"])
KNOWN_CARD_IDS = {
    card["card_id"] for card in brute_decoding.cards(TABLES["profile_store"])
}


def feed(spark, base_dir, start_dashboards, capacity):
    cards_df = profile_hashes.card_profiles(
        create_input_df(spark, "profile_store", TABLES["profile_store"])
    )

    def start_job(data, job):
        return start_dashboards(
            data.stream("topic_messages"), cards_df, job, capacity=capacity
        )

    return feed_in_batches(spark, base_dir, LOG, start_job)


def make_alarm_event(seconds, alarm_type, card_id=1):
    payload = {
        "card_id": card_id,
        "alarm_time": at(seconds).timestamp(),
        "alarm_type": alarm_type,
    }
    return payload, schemas.ALARMS_TOPIC


def make_payment_event(seconds, card_id=1):
    return (
        wire_fields(make_payment(0, seconds, card_id=card_id)),
        schemas.TRANSACTIONS_TOPIC,
    )


def make_message_log(events):
    return [make_message(seq, *event) for seq, event in enumerate(events)]


def apply_log_to_boards(spark, log, capacity, boards=None):
    messages_df = create_input_df(spark, "topic_messages", log)
    alarms_df = decoding.get_accepted_alarms(decoding.decode_alarms(messages_df))
    return update_boards(
        decoding.decode_valid_payments(messages_df), alarms_df, boards, capacity
    )


def test_label_dashboards_retain_latest_points(spark, tmp_path, small_segments):
    summary_df = feed(spark, tmp_path, keep_label_dashboards, 15).drop("multi_day")
    assert_same_rows(
        summary_df, brute_dashboards.card_summaries(PAYMENTS, KNOWN_CARD_IDS, 15)
    )

    def read_output(name, *keys):
        return KeyedTable(spark, f"{tmp_path}/output/{name}", ["card_id", *keys]).read()

    latest_payments = [
        payment for payment in PAYMENTS if payment["card_id"] == FLEET_CARD
    ][-15:]
    for name, columns in [
        ("series", ["ts", "value"]),
        ("heat_points", ["latitude", "longitude"]),
    ]:
        points_df = (
            read_output(name, "slot")
            .filter(col("card_id") == FLEET_CARD)
            .select(columns)
        )
        assert_same_rows(
            points_df,
            [
                {column: payment[column] for column in columns}
                for payment in latest_payments
            ],
        )
    unknown_ids = {row.card_id for row in read_output("unknown_cards").collect()}
    assert (
        unknown_ids
        and unknown_ids == {payment["card_id"] for payment in PAYMENTS} - KNOWN_CARD_IDS
    )


@pytest.mark.parametrize("capacity", [2, 15])
def test_alarm_dashboards_restore_buffered_alarms_on_restart(spark, tmp_path, capacity):
    timeline_df = feed(spark, tmp_path, keep_alarm_dashboards, capacity).drop("slot")
    assert_same_rows(
        timeline_df,
        brute_dashboards.timelines(PAYMENTS, ALARMS, KNOWN_CARD_IDS, capacity),
    )


def test_kafka_timeline_matches_file_log_timeline(spark, tmp_path):
    records_df = create_input_df(
        spark, "topic_messages", TABLES["topic_messages"]
    ).selectExpr(
        "topic",
        "0 AS partition",
        "row_number() OVER (PARTITION BY topic ORDER BY msg_seq) AS offset",
        "timestamp_seconds(row_number() OVER (ORDER BY msg_seq)) AS timestamp",
        "CAST(payload AS BINARY) AS value",
    )
    records_df.write.parquet(f"{tmp_path}/records")
    stream_df = spark.readStream.schema(records_df.schema).parquet(
        f"{tmp_path}/records"
    )
    cards_df = profile_hashes.card_profiles(
        create_input_df(spark, "profile_store", TABLES["profile_store"])
    )
    job = StreamJob(
        f"{tmp_path}/output", f"{tmp_path}/restart", prepare=kafka.as_message_log
    )
    timeline_df = (
        keep_alarm_dashboards(stream_df, cards_df, job).final().drop("slot", "msg_seq")
    )
    expected = brute_dashboards.timelines(PAYMENTS, ALARMS, KNOWN_CARD_IDS, 10_000)
    assert_same_rows(
        timeline_df,
        [{name: row[name] for name in timeline_df.columns} for row in expected],
    )


@pytest.mark.parametrize("alarm_share", [0.005, 0.4])
def test_hot_key_boards_match_reference_after_splitting(spark, alarm_share):
    """Each card's final payments cover every base timestamp, so their flags expose the buffered alarms."""
    rng = random.Random(1)
    card_ids = [1, 2, 3]
    times = range(0, 40, 5)
    events = []
    for seq in range(1500):
        card_id, seconds = rng.choice(card_ids), rng.choice(times) + rng.choice(
            [0, 0.9, -0.9]
        )
        if rng.random() < alarm_share:
            events.append(make_alarm_event(seconds, f"type {seq}", card_id))
        else:
            events.append(
                make_payment_event(
                    seconds if rng.random() < alarm_share else 100, card_id
                )
            )
    log = make_message_log(
        events
        + [
            make_payment_event(seconds, card_id)
            for seconds in times
            for card_id in card_ids
        ]
    )
    payments = brute_decoding.live_payments(log)
    alarms = brute_decoding.alarms(log)
    expected = brute_dashboards.timelines(payments, alarms, set(card_ids), len(times))
    assert any(point["flag"] for point in expected)

    previous_boards = apply_log_to_boards(spark, log[:600], len(times))
    boards = apply_log_to_boards(spark, log[600:], len(times), previous_boards)
    assert_same_rows(build_board_timelines(boards).drop("slot"), expected)


def test_long_buffered_alarm_does_not_require_pass_per_segment(spark, monkeypatch):
    pairs = [
        event
        for n in range(1, 700)
        for event in (make_alarm_event(10 * n, "A"), make_payment_event(10 * n))
    ]
    log = make_message_log([make_alarm_event(0, "held"), *pairs, make_payment_event(0)])
    run_segments = state_machine._run_segments
    passes = []
    monkeypatch.setattr(
        state_machine,
        "_run_segments",
        lambda *args: passes.append(args[0]) or run_segments(*args),
    )
    timeline_df = build_board_timelines(apply_log_to_boards(spark, log, 10)).orderBy(
        "msg_seq"
    )
    assert [point.alarm_type for point in timeline_df.collect()] == 9 * ["A"] + ["held"]
    assert len(passes) <= 3 and len(passes[0].cuts.first()[1]) > 20


def test_payment_slot_is_stable_until_eviction(spark):
    log = make_message_log([make_payment_event(seconds) for seconds in range(6)])
    boards = apply_log_to_boards(
        spark, log[5:], 4, apply_log_to_boards(spark, log[:5], 4)
    )
    slots = dict(build_board_timelines(boards).select("msg_seq", "slot").collect())
    assert slots == {5: 0, 2: 1, 3: 2, 4: 3}


def test_alarm_flags_one_earlier_and_one_later_payment(spark):
    events = [
        make_payment_event(100),
        make_payment_event(100.5),
        make_alarm_event(100.4, "A"),
        make_alarm_event(100.4, "B"),
    ]
    events += [
        make_alarm_event(201, "C"),
        make_payment_event(200),
        make_payment_event(101),
        make_payment_event(101),
        make_payment_event(101),
    ]
    timeline_df = build_board_timelines(
        apply_log_to_boards(spark, make_message_log(events), 10)
    ).orderBy("msg_seq")
    assert [point.alarm_type for point in timeline_df.collect()] == [
        "B",
        None,
        None,
        "A",
        "B",
        None,
    ]


def test_user_dashboards_aggregate_across_listed_cards(
    spark, awkward_dir, tmp_path, small_segments
):
    data = DataFolder(spark, awkward_dir)
    users = brute_decoding.users(TABLES["profile_store"])
    profiles_df = profile_hashes.user_profiles(data.table("profile_store"))
    summary_df = write_user_dashboards(
        data.table("topic_messages"), profiles_df, str(tmp_path), 15
    )
    expected = brute_dashboards.user_summaries(PAYMENTS, users, 15)
    assert_same_rows(summary_df, expected)
    assert read_files(spark, f"{tmp_path}/unreadable_lists").count() == len(
        users
    ) - len(expected)
    n_points = sum(user["n_payments"] for user in expected)
    assert read_files(spark, f"{tmp_path}/heat_points").count() == n_points


def test_dashboard_queries_match_reference(spark, sample_dir):
    log = read_table_rows(sample_dir, "topic_messages")
    store = read_table_rows(sample_dir, "profile_store")
    payments = brute_decoding.live_payments(log)
    alarms = brute_decoding.alarms(log)
    known_card_ids = {card["card_id"] for card in brute_decoding.cards(store)}
    users = brute_decoding.users(store)
    expected = {
        queries.card_dashboard_labels: brute_dashboards.card_summaries(
            payments, known_card_ids, 10_000
        ),
        queries.card_dashboard_alarms: brute_dashboards.timelines(
            payments, alarms, known_card_ids, 10_000
        ),
        queries.user_dashboard: brute_dashboards.user_summaries(
            payments, users, 10_000
        ),
        queries.user_dashboard_alarms: [
            point | {"user_id": user["user_id"]}
            for user in users
            for point in brute_dashboards.timelines(
                payments, alarms, user["cards"] or (), 10_000
            )
        ],
    }
    for query, rows in expected.items():
        assert_same_rows(query(spark, sample_dir), rows)
