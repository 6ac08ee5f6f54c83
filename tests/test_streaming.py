"""Streaming results must not depend on micro-batch boundaries, restarts or replayed batches."""

import json

import pytest

from cardwatch import schemas
from cardwatch.operators.detection import Detector
from cardwatch.plans import live
from cardwatch.plans.data_folder import DataFolder
from cardwatch.plans.sql import equivalent_sql
from cardwatch.sources.decoding import decode_valid_payments
from cardwatch.sources.tables import stream_files
from cardwatch.streaming import detection, intake, matching, summaries
from cardwatch.streaming.runner import StreamJob
from cardwatch.streaming.sinks import AppendTable, KeyedTable
from tests.support import brute_decoding, brute_rules
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import add_table_file, at, make_payment, write_data_folder
from tests.support.compare import (
    assert_same_rows,
    rows_of,
    run_duckdb_query,
    read_table_rows,
)
from tests.support.feeding import feed_in_batches
from tests.support.wire import to_wire_alarm

TABLES = generate_edge_case_tables()


@pytest.fixture
def feed(spark, tmp_path, small_segments):
    def run(start, *table_names):
        return feed_in_batches(
            spark, tmp_path, {name: TABLES[name] for name in table_names}, start
        )

    return run


def to_live_alarm_rows(alarms):
    """Convert the `brute_rules` alarms raised by live payments to detection job output rows."""
    return [
        dict(zip(("msg_seq", "item_pos"), alarm["seq"]))
        | {name: alarm[name] for name in ("card_id", "alarm_type", "alarm_time")}
        for alarm in alarms
        if isinstance(alarm["seq"], tuple)
    ]


def assert_published_alarms_match(published_df, alarms):
    parsed = [
        row | {"message": json.loads(row["message"])} for row in rows_of(published_df)
    ]
    messages = [{"message": to_wire_alarm(alarm)} for alarm in alarms]
    assert_same_rows(
        parsed,
        [row | message for row, message in zip(to_live_alarm_rows(alarms), messages)],
    )


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("stream_activity_summary", summaries.keep_card_activity),
        ("stream_heat_map", summaries.keep_heat_map),
        ("stream_daily_spend", summaries.keep_daily_spend),
        ("stream_velocity_windows", summaries.keep_busy_windows),
        ("stream_drop_resends", intake.drop_resends),
        ("stream_late_payments", intake.report_late_payments),
    ],
)
def test_payment_job_matches_equivalent_sql(feed, awkward_dir, name, job):
    output_df = feed(
        lambda data, job_config: job(data.stream("payments"), job_config), "payments"
    )
    assert_same_rows(output_df, run_duckdb_query(awkward_dir, equivalent_sql(name)))


@pytest.mark.parametrize(
    ("name", "alarm_types"),
    [
        ("all_alarms", schemas.ALARM_TYPES),
        ("stream_threshold_alarms", schemas.THRESHOLD_ALARMS),
    ],
)
def test_rules_on_typed_payments(spark, feed, awkward_dir, name, alarm_types):
    def start(data, job):
        initial_state = DataFolder(spark, awkward_dir).rule_memory()
        detector = Detector.of(alarm_types)
        return detection.detect_in_payments(
            data.stream("payments"), detector, job, initial_state
        )

    expected = run_duckdb_query(awkward_dir, equivalent_sql(name))
    assert_same_rows(feed(start, "payments").select(*expected[0]), expected)


def test_profile_write_back(spark, feed, awkward_dir):
    def start(data, job):
        profiles_df = DataFolder(spark, awkward_dir).cards()
        return detection.write_back_profiles(data.stream("payments"), profiles_df, job)

    expected = run_duckdb_query(awkward_dir, equivalent_sql("profile_writeback"))
    assert_same_rows(feed(start, "payments"), expected)


def test_stream_matching_is_independent_of_arrival_order(feed, awkward_dir):
    def start(data, job):
        return matching.match_streams(
            data.stream("payments"), data.stream("alarm_feed"), job
        )

    expected = run_duckdb_query(awkward_dir, equivalent_sql("stream_match_alarms"))
    assert_same_rows(feed(start, "payments", "alarm_feed"), expected)


def test_routes_each_message_exactly_once(feed, tmp_path):
    def start(data, job):
        return intake.route_topics(data.stream("topic_messages"), job)

    routes = {schemas.TRANSACTIONS_TOPIC: "payments", schemas.ALARMS_TOPIC: "alarms"}
    messages = TABLES["topic_messages"]
    expected = [row | {"route": routes.get(row["topic"], "other")} for row in messages]
    assert_same_rows(feed(start, "topic_messages"), expected)
    assert len(list(tmp_path.glob("output/messages/route=*"))) == 3


def test_detection_job_end_to_end(spark, feed, awkward_dir, tmp_path):
    forwarded_counts = []
    profiles_df = DataFolder(spark, awkward_dir).cards()

    def forward(alarms_df):
        forwarded_counts.append(alarms_df.count())

    def start(data, job):
        # Profiles must only be loaded on the first start, so pass an empty DataFrame on restarts.
        initial_profiles_df = profiles_df.limit(0) if forwarded_counts else profiles_df
        messages_df = data.stream("topic_messages")
        return detection.detect_in_messages(
            messages_df, initial_profiles_df, job, forward=forward
        )

    published_df = feed(start, "topic_messages")
    payments = brute_decoding.live_payments(TABLES["topic_messages"])
    alarms = brute_rules.all_alarms(
        payments, read_table_rows(awkward_dir, "card_profiles")
    )
    assert_published_alarms_match(published_df, alarms)
    assert sum(forwarded_counts[:-1]) == len(alarms)

    _, rejects = brute_decoding.decode_payments_and_rejects(TABLES["topic_messages"])
    assert AppendTable(spark, f"{tmp_path}/output/rejects").read().count() == len(
        rejects
    )

    updated_profiles_df = KeyedTable(
        spark, f"{tmp_path}/output/card_profiles", ["card_id"]
    ).read()
    stored_times = {
        card["card_id"]: card["last_ts"] for card in TABLES["card_profiles"]
    }
    first_times = {payment["card_id"]: payment["ts"] for payment in reversed(payments)}
    last_times = {
        card["card_id"]: card["last_ts"] for card in rows_of(updated_profiles_df)
    }
    assert last_times == stored_times | first_times


def test_detection_uses_profiles_from_key_value_store(spark, sample_dir):
    payments = brute_decoding.live_payments(
        read_table_rows(sample_dir, "topic_messages")
    )
    profiles = brute_decoding.cards(read_table_rows(sample_dir, "profile_store"))
    alarms = brute_rules.all_alarms(payments, profiles)
    assert_published_alarms_match(live.detect_alarms_live(spark, sample_dir), alarms)


def test_cold_start_uses_only_written_back_profiles(spark, data_dir):
    payments = brute_decoding.live_payments(read_table_rows(data_dir, "topic_messages"))
    updated_profiles = run_duckdb_query(data_dir, equivalent_sql("profile_writeback"))
    alarms = brute_rules.all_alarms(payments, updated_profiles)
    assert_same_rows(
        live.restart_from_profiles(spark, data_dir), to_live_alarm_rows(alarms)
    )


def test_warm_start_resumes_from_backfill_state(spark, data_dir):
    payments = brute_rules.get_valid_payments(read_table_rows(data_dir, "payments"))
    payments += brute_decoding.live_payments(
        read_table_rows(data_dir, "topic_messages")
    )
    alarms = brute_rules.all_alarms(
        payments, read_table_rows(data_dir, "card_profiles")
    )
    assert_same_rows(
        live.backfill_then_live(spark, data_dir), to_live_alarm_rows(alarms)
    )


def test_payment_job_accepts_decoded_topic_messages(feed, tmp_path):
    def start(data, job):
        return summaries.keep_daily_spend(
            decode_valid_payments(data.stream("topic_messages")), job
        )

    decoded = enumerate(brute_decoding.live_payments(TABLES["topic_messages"]))
    typed_dir = write_data_folder(
        tmp_path / "typed", payments=[payment | {"seq": n} for n, payment in decoded]
    )
    expected = run_duckdb_query(typed_dir, equivalent_sql("stream_daily_spend"))
    assert_same_rows(feed(start, "topic_messages"), expected)


def test_deduplication_keeps_first_record_and_treats_signed_zeros_as_equal(
    spark, tmp_path
):
    original = make_payment(1, value=-0.0, anomaly=True)
    add_table_file(
        tmp_path,
        "payments",
        [make_payment(3, value=0.0), original, make_payment(2, value=0.0)],
    )
    assert rows_of(live.stream_drop_resends(spark, str(tmp_path))) == [original]


def test_job_with_processing_time_trigger_keeps_running(spark, tmp_path):
    add_table_file(tmp_path, "payments", [make_payment(1, 0)])
    payments_df = stream_files(
        spark, f"{tmp_path}/payments.parquet", schemas.PAYMENTS, 1
    )
    job = StreamJob(f"{tmp_path}/output", f"{tmp_path}/restart", "100 milliseconds")
    running_job = detection.detect_in_payments(
        payments_df, Detector.of([schemas.RAPID_TRANSACTIONS]), job
    )
    try:
        running_job.query.processAllAvailable()
        assert running_job.read().count() == 0
        add_table_file(tmp_path, "payments", [make_payment(2, 3)])
        running_job.query.processAllAvailable()
        assert [alarm.seq for alarm in running_job.read().collect()] == [2]
    finally:
        running_job.query.stop()


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    payments_df = DataFolder(spark, awkward_dir).stream("payments")
    running_job = summaries.keep_heat_map(payments_df, StreamJob.under(str(tmp_path)))
    running_job.final()
    assert (
        "rocksdbPutCount"
        in running_job.query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_watermark_evicts_old_windows_from_state(spark, tmp_path):
    job = StreamJob.under(str(tmp_path))
    data = DataFolder(spark, str(tmp_path))
    for batch in (
        [make_payment(1, 0), make_payment(2, 0)],
        [make_payment(3, 10**6)],
        [make_payment(4, 10**6)],
    ):
        add_table_file(tmp_path, "payments", batch)
        running_job = summaries.keep_busy_windows(
            data.stream("payments"), job, max_lateness="1 day"
        )
        windows = rows_of(running_job.final())
    assert len(windows) == 10 and min(row["window_start"] for row in windows) == at(
        -240
    )
    assert running_job.query.lastProgress.stateOperators[0].numRowsTotal == 5


def test_stream_matching_prunes_day_partitions(spark, tmp_path, monkeypatch):
    original_around = matching._around
    scanned_partitions = set()

    def record_scanned_partitions(*args):
        history_df = original_around(*args)
        scanned_partitions.update(
            file.split("/")[-2] for file in history_df.inputFiles() if "/day=" in file
        )
        return history_df

    monkeypatch.setattr(matching, "_around", record_scanned_partitions)
    noon_offsets = [43_200 + 86_400 * day for day in range(10)]
    payments = [make_payment(seq, offset) for seq, offset in enumerate(noon_offsets)]
    data = DataFolder(spark, write_data_folder(tmp_path, payments=payments))
    for days in ([], [0, 9]):
        alarms = [
            {"alarm_seq": day, "alarm_time": at(noon_offsets[day])} for day in days
        ]
        add_table_file(
            tmp_path,
            "alarm_feed",
            [a | {"card_id": 1, "alarm_type": "X"} for a in alarms],
        )
        streams = data.stream("payments"), data.stream("alarm_feed")
        matches_df = matching.match_streams(
            *streams, StreamJob.under(str(tmp_path))
        ).final()
        assert sorted(match.seq for match in matches_df.collect()) == days
    assert len(scanned_partitions) == 2
