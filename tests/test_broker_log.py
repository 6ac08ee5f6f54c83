"""Tests for merging broker partitions and for the jobs that consume the merged log."""

import json
import random

from cardwatch import schemas
from cardwatch.jobs.log_merging import merge_log
from cardwatch.plans import live, messages
from cardwatch.sources import profile_hashes
from cardwatch.streaming.profile_updates import detect_with_updates
from cardwatch.streaming.sinks import AppendTable, KeyedTable
from cardwatch.streaming.user_maps import maintain_user_maps
from tests.support import brute_decoding, brute_logs
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import (
    at,
    create_input_df,
    make_message,
    make_payment,
    wire_fields,
)
from tests.support.compare import assert_same_rows, rows_of, read_table_rows
from tests.support.feeding import feed_in_batches

TABLES = generate_edge_case_tables()


def to_expected_alarm_row(alarm: dict, position: dict) -> dict:
    columns = ("card_id", "alarm_type", "alarm_time", "average")
    return (
        position
        | {"item_pos": alarm["seq"][1]}
        | {name: alarm.get(name) for name in columns}
    )


def test_partitions_merge_into_total_order(spark, data_dir):
    expected = brute_logs.merge_deliveries(read_table_rows(data_dir, "broker_log"))
    assert_same_rows(messages.merge_log_partitions(spark, data_dir), expected)


def test_rerun_appends_only_new_messages(spark, tmp_path):
    deliveries = TABLES["broker_log"]
    initial_rows = rows_of(
        merge_log(create_input_df(spark, "broker_log", deliveries[::2]), str(tmp_path))
    )
    log_df = merge_log(create_input_df(spark, "broker_log", deliveries), str(tmp_path))
    assert_same_rows(log_df.filter(f"msg_seq <= {len(initial_rows)}"), initial_rows)
    expected_seqs = [row["msg_seq"] for row in brute_logs.merge_deliveries(deliveries)]
    assert sorted(row["msg_seq"] for row in rows_of(log_df)) == expected_seqs


def test_merged_log_queries_match_reference(spark, sample_dir):
    log = brute_logs.merge_deliveries(read_table_rows(sample_dir, "broker_log"))
    store = read_table_rows(sample_dir, "profile_store")
    payments = brute_decoding.live_payments(log)
    users = brute_decoding.users(store)
    expected_maps = brute_logs.user_maps(payments, users, 10_000)
    assert_same_rows(live.stream_user_heat_map(spark, sample_dir), expected_maps)

    alarms, _ = brute_logs.detect_with_updates(log, brute_decoding.cards(store))
    expected = [
        to_expected_alarm_row(a, {"record_id": log[a["seq"][0] - 1]["record_id"]})
        for a in alarms
    ]
    assert_same_rows(live.detect_with_profile_updates(spark, sample_dir), expected)


def test_user_maps_evict_old_points_and_drop_empty_cells(spark, tmp_path):
    log = TABLES["topic_messages"]
    store = TABLES["profile_store"]
    users_df = profile_hashes.user_profiles(
        create_input_df(spark, "profile_store", store)
    )

    def start_job(data, job):
        return maintain_user_maps(
            data.stream("topic_messages"), users_df, job, capacity=3
        )

    maps_df = feed_in_batches(spark, tmp_path, {"topic_messages": log}, start_job)
    payments = brute_decoding.live_payments(log)
    users = brute_decoding.users(store)
    assert_same_rows(maps_df, brute_logs.user_maps(payments, users, 3))
    invalid_lists_df = KeyedTable(
        spark, f"{tmp_path}/output/unreadable_lists", ["user_id"]
    ).read()
    assert invalid_lists_df.count() == sum(user["cards"] is None for user in users) > 0


def test_profile_updates_apply_in_log_order_across_restarts(spark, tmp_path):
    """Long runs of zero and negative amounts force cards to reload their profile average."""
    rng, log, amounts = random.Random(2), [], {}
    for seq in range(900):
        card_id = rng.randrange(2 + seq // 150)
        if seq % 150 == 0:
            amounts = {card: rng.choice([0.0, -1.0, 30.0]) for card in range(9)}
        if rng.random() < 0.12:
            average = rng.choice([0.0, 0.0, 1.5, -2.0, -3.0, 40.0, None, "7"])
            update = {"card_id": card_id + rng.choice([0, 1]), "avg_value": average}
            update["last_transaction_time"] = at(rng.choice([-(10**7), 0])).timestamp()
            log.append(make_message(seq, update, schemas.PROFILES_TOPIC))
        else:
            payment = make_payment(
                0, seq * 400, card_id=card_id, value=amounts[card_id]
            )
            log.append(make_message(seq, wire_fields(payment)))
    cards = [{"card_id": 0, "avg_value": 2.0, "last_ts": at(-(10**7))}]

    def start_job(data, job):
        profiles_df = create_input_df(spark, "card_profiles", cards)
        return detect_with_updates(data.stream("topic_messages"), profiles_df, job)

    published = rows_of(
        feed_in_batches(spark, tmp_path, {"topic_messages": log}, start_job)
    )
    for row in published:
        row["average"] = json.loads(row.pop("message")).get("average")
    alarms, expected_profiles = brute_logs.detect_with_updates(log, cards)
    assert {0.0, -2.0} <= {alarm.get("average") for alarm in alarms}
    assert_same_rows(
        published, [to_expected_alarm_row(a, {"msg_seq": a["seq"][0]}) for a in alarms]
    )
    updated_profiles_df = KeyedTable(
        spark, f"{tmp_path}/output/card_profiles", ["card_id"]
    ).read()
    assert_same_rows(
        updated_profiles_df.select(*expected_profiles[0]), expected_profiles
    )
    n_valid = len(
        brute_decoding.live_payments(log) + brute_decoding.profile_writes(log)
    )
    assert (
        AppendTable(spark, f"{tmp_path}/output/rejects").read().count()
        == len(log) - n_valid
    )
