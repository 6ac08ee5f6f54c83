"""Messages that the library writes, and the records that carry them over Kafka."""

import json
from decimal import Decimal

from cardwatch import schemas
from cardwatch.jobs import archive
from cardwatch.plans import messages
from cardwatch.plans.data_folder import DataFolder
from cardwatch.sources import decoding, encoding, kafka, profile_hashes
from cardwatch.sources.tables import read_files
from tests.support import brute_rules
from tests.support.brute_rules import is_finite
from tests.support.builders import at, create_input_df, make_message, make_payment
from tests.support.compare import (
    assert_same_rows,
    rows_of,
    read_table_rows,
    collect_non_null_fields,
)
from tests.support.wire import to_wire_alarm


def test_published_payments_read_back_unchanged(spark, data_dir):
    expected = [
        paid | {"message_key": str(paid["user_id"]), "n_keys": 9}
        for paid in brute_rules.get_valid_payments(
            read_table_rows(data_dir, "payments")
        )
    ]
    assert_same_rows(
        messages.publish_transactions(spark, data_dir).drop("message"), expected
    )


def test_detection_can_read_published_payments(spark, awkward_dir, tmp_path):
    archive.publish_payments(
        DataFolder(spark, awkward_dir).table("payments"), str(tmp_path)
    )
    log = read_files(spark, f"{tmp_path}/messages", schemas.TOPIC_MESSAGES)
    decoded = decoding.decode_valid_payments(log).drop("seq", "item_pos")
    decoded = decoded.withColumnRenamed("msg_seq", "seq")
    assert_same_rows(
        decoded,
        brute_rules.get_valid_payments(read_table_rows(awkward_dir, "payments")),
    )


def test_times_are_written_exactly_and_null_labels_are_kept(spark):
    paid = create_input_df(spark, "payments", [make_payment(1, 1e-6, anomaly=None)])
    sent = json.loads(
        encoding.encode_payment_messages(paid).first().payload, parse_float=Decimal
    )
    assert sent["timestamp"] == Decimal("1735689600.000001")
    assert sent["anomaly"] is None and sent["anomaly_type"] is None


def test_alarm_messages_hold_their_own_fields_and_read_back(spark, data_dir):
    payments = brute_rules.get_valid_payments(read_table_rows(data_dir, "payments"))
    alarms = brute_rules.all_alarms(
        payments, read_table_rows(data_dir, "card_profiles")
    )
    published = rows_of(messages.publish_alarms(spark, data_dir))
    expected = [
        {
            key: alarm[key]
            for key in ("seq", "payment_seq", "alarm_type", "card_id", "alarm_time")
        }
        | {
            "message": to_wire_alarm(alarm),
            "field_names": ",".join(sorted(to_wire_alarm(alarm))),
        }
        for alarm in alarms
    ]
    assert_same_rows(
        [row | {"message": json.loads(row["message"])} for row in published], expected
    )

    log = [make_message(0, row["message"], schemas.ALARMS_TOPIC) for row in published]
    decoded = decoding.get_accepted_alarms(
        decoding.decode_alarms(create_input_df(spark, "topic_messages", log))
    )
    sent = [
        {k: v for k, v in alarm.items() if not k.endswith("seq")} for alarm in alarms
    ]
    assert_same_rows(collect_non_null_fields(decoded.drop("msg_seq")), sent)


def test_exported_profiles_load_back(spark, data_dir):
    fields = brute_rules.group_by_key(
        messages.export_profiles(spark, data_dir).collect(), "store_key"
    )
    store = [
        {"store_key": key, "entries": {row.field: row.text for row in rows}}
        for key, rows in fields.items()
    ]

    def readable(profile):
        """Only finite numbers and actual card ids survive the store."""
        kept = {
            name: each if is_finite(each) else None for name, each in profile.items()
        }
        if kept.get("cards"):
            kept["cards"] = [
                card_id for card_id in kept["cards"] if card_id is not None
            ]
        return kept

    hashes = create_input_df(spark, "profile_store", store)
    for load in (profile_hashes.card_profiles, profile_hashes.user_profiles):
        assert_same_rows(
            load(hashes), map(readable, read_table_rows(data_dir, load.__name__))
        )


def test_kafka_topics_merge_by_append_time_in_offset_order(spark):
    paid = schemas.TRANSACTIONS_TOPIC
    alarmed = schemas.ALARMS_TOPIC
    arrivals = [
        (paid, 0, 2**40, 1),
        (paid, 999, 5, 2),
        (alarmed, 0, 0, 3),
        (paid, 999, 6, 5),
    ]
    arrivals += [(paid, 999, 7, 0), (alarmed, 0, 1, 6), (paid, 0, 2**40 + 1, 7)]
    records = [
        (*place, at(time), b"%d" % n) for n, (*place, time) in enumerate(arrivals)
    ]
    schema = (
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    )
    batch = spark.createDataFrame(records[::-1], schema)
    log = (
        kafka.as_message_log(batch, 0)
        .union(kafka.as_message_log(batch, 1))
        .orderBy("msg_seq")
    )
    assert log.dtypes == create_input_df(spark, "topic_messages", []).dtypes
    rows = log.collect()
    assert len({row.msg_seq for row in rows}) == 2 * len(records)
    assert [int(row.payload) for row in rows] == 2 * list(range(len(records)))


def test_kafka_records_keep_each_users_order(spark):
    payments = [make_payment(seq, seq, user_id=seq % 3) for seq in reversed(range(30))]
    records = kafka.to_payment_records(
        encoding.encode_payment_messages(create_input_df(spark, "payments", payments))
    )
    for key, sent in brute_rules.group_by_key(rows_of(records), "key").items():
        times = [json.loads(record["value"])["timestamp"] for record in sent]
        assert times == [at(seq).timestamp() for seq in range(int(key), 30, 3)]
