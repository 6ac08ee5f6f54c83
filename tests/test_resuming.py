"""End-to-end publishing and detection: reruns, log appends, batch limits and out-of-order files."""

import pytest
from pyspark.errors import StreamingQueryException

from cardwatch import schemas
from cardwatch.jobs import archive
from cardwatch.operators.detection import Detector
from cardwatch.sources import encoding
from cardwatch.sources.decoding import decode_valid_payments
from cardwatch.sources.logs import append_to_log
from cardwatch.sources.tables import stream_files
from cardwatch.streaming import detection
from cardwatch.streaming.runner import StreamJob
from tests.support import brute_rules
from tests.support.builders import (
    add_table_file,
    create_input_df,
    make_message,
    make_payment,
    wire_fields,
)
from tests.support.feeding import feed_in_batches

PAYMENTS = [
    make_payment(seq, seq * 3 + seq // 5 * 20, card_id=seq % 2) for seq in range(60)
]


def start_rapid_alarm_job(spark, folder, files_per_batch):
    payments = stream_files(
        spark, f"{folder}/payments.parquet", schemas.PAYMENTS, files_per_batch
    )
    detector = Detector.of([schemas.RAPID_TRANSACTIONS])
    job = StreamJob.under(str(folder))
    return detection.detect_in_payments(payments, detector, job)


def get_expected_alarm_seqs(payments: list[dict]) -> list[int]:
    return sorted(alarm["seq"] for alarm in brute_rules.all_alarms(payments))


def test_republishing_appends_only_new_payments_and_alarms(spark, tmp_path):
    job = StreamJob.under(str(tmp_path))
    profiles = create_input_df(spark, "card_profiles", [])
    for published in (PAYMENTS[:33], PAYMENTS[:33], PAYMENTS):
        archive.publish_payments(
            create_input_df(spark, "payments", published), str(tmp_path)
        )
        assert spark.read.parquet(f"{tmp_path}/messages").count() == len(published)
        log = stream_files(spark, f"{tmp_path}/messages", schemas.TOPIC_MESSAGES, 1)
        alarms = detection.detect_in_messages(log, profiles, job).final()
        assert sorted(
            alarm.msg_seq for alarm in alarms.collect()
        ) == get_expected_alarm_seqs(published)


def test_multi_file_log_is_read_in_order_one_file_per_batch(spark, tmp_path):
    for payments in (PAYMENTS[:45], PAYMENTS):
        messages = encoding.encode_payment_messages(
            create_input_df(spark, "payments", payments[::-1])
        )
        append_to_log(messages, f"{tmp_path}/log", messages_per_file=4)
    log = stream_files(spark, f"{tmp_path}/log", schemas.TOPIC_MESSAGES, 1)
    batches = []
    job = StreamJob.under(str(tmp_path))
    job.start_batches(
        log, lambda batch: batches.append(batch.rows.collect())
    ).awaitTermination()
    assert len(batches) >= 15
    assert [row.msg_seq for rows in batches for row in rows] == list(range(60))


def test_publishing_rejects_new_payments_before_log_end(spark, tmp_path):
    archive.publish_payments(
        create_input_df(spark, "payments", PAYMENTS[5:9]), str(tmp_path)
    )
    with pytest.raises(ValueError, match="ends at position 8"):
        archive.publish_payments(
            create_input_df(spark, "payments", PAYMENTS), str(tmp_path)
        )


def test_out_of_order_file_fails_the_job(spark, tmp_path):
    add_table_file(tmp_path, "payments", PAYMENTS[10:])
    start_rapid_alarm_job(spark, tmp_path, 1).final()
    add_table_file(tmp_path, "payments", PAYMENTS[:10])
    with pytest.raises(StreamingQueryException, match="seq 0 came after 59"):
        start_rapid_alarm_job(spark, tmp_path, 1).final()


def test_twenty_micro_batches_with_merged_state_match_single_batch(spark, tmp_path):
    payments = create_input_df(spark, "payments", PAYMENTS).selectExpr(
        "*", "seq AS msg_seq"
    )
    append_to_log(payments, f"{tmp_path}/payments.parquet", messages_per_file=3)
    running_job = start_rapid_alarm_job(spark, tmp_path, 1)
    assert sorted(
        alarm.seq for alarm in running_job.final().collect()
    ) == get_expected_alarm_seqs(PAYMENTS)
    assert running_job.query.lastProgress.batchId >= 19


def test_detection_resumes_on_payments_decoded_from_log(spark, tmp_path):
    def start_job(data, job):
        payments = decode_valid_payments(data.stream("topic_messages"))
        detector = Detector.of([schemas.RAPID_TRANSACTIONS])
        return detection.detect_in_payments(payments, detector, job)

    log = [make_message(payment["seq"], wire_fields(payment)) for payment in PAYMENTS]
    alarms = feed_in_batches(spark, tmp_path, {"topic_messages": log}, start_job)
    assert sorted(
        alarm.seq.msg_seq for alarm in alarms.collect()
    ) == get_expected_alarm_seqs(PAYMENTS)
