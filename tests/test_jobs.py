"""Batch job outputs and rerun behaviour."""

import pytest
from pyspark.sql.functions import col, raise_error

from cardwatch import schemas
from cardwatch.jobs import archive, profile_store
from cardwatch.operators.detection import Detector, DetectorState
from cardwatch.plans.data_folder import DataFolder
from cardwatch.plans.sql import equivalent_sql
from cardwatch.sources.tables import read_files, replace_table, get_table_versions
from tests.support import brute_rules
from tests.support.builders import create_input_df, make_payment
from tests.support.compare import (
    assert_same_rows,
    rows_of,
    run_duckdb_query,
    read_table_rows,
)


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def applications(spark, *card_user_pairs):
    rows = [
        {"application_seq": seq, "card_id": card_id, "user_id": user_id}
        for seq, (card_id, user_id) in enumerate(card_user_pairs)
    ]
    return create_input_df(spark, "card_applications", rows)


def users(spark, cards_by_user):
    return create_input_df(
        spark,
        "user_profiles",
        [{"user_id": u, "cards": c} for u, c in cards_by_user.items()],
    )


def read_cards_by_user(spark, store):
    return {
        user.user_id: user.cards
        for user in profile_store.read_users(spark, store).collect()
    }


def test_each_payment_is_either_clean_or_quarantined(spark, data, tmp_path):
    archive.split_archive(
        create_input_df(spark, "payments", [make_payment(1, -1e9)]), str(tmp_path)
    )
    quarantine = archive.split_archive(data.table("payments"), str(tmp_path))
    payments = read_table_rows(data.path, "payments")
    clean = [
        payment | {"payment_date": payment["ts"].date()}
        for payment in brute_rules.get_valid_payments(payments)
    ]
    assert_same_rows(read_files(spark, f"{tmp_path}/clean"), clean)
    invalid = [
        payment for payment in payments if not brute_rules.get_valid_payments([payment])
    ]
    assert_same_rows(quarantine.drop("bad_fields"), invalid)


def test_backfill_overwrites_previous_output(spark, data, tmp_path):
    for seconds in (0, 86400):
        payments = [make_payment(1, seconds, value=-1.0), make_payment(2, value=None)]
        alarms = archive.backfill(
            create_input_df(spark, "payments", payments), data.cards(), str(tmp_path)
        )
    assert alarms.count() == read_files(spark, f"{tmp_path}/quarantine").count() == 1
    (file,) = read_files(spark, f"{tmp_path}/alarms").inputFiles()
    assert "/alarm_date=2025-01-02/" in file


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="on purpose"):
        failing_df = spark.range(9).filter(raise_error("on purpose").cast("boolean"))
        replace_table(failing_df, str(tmp_path))
    assert read_files(spark, str(tmp_path)).count() == 3
    same_table_df = read_files(spark, str(tmp_path)).filter("id > 0")
    assert replace_table(same_table_df, str(tmp_path)).count() == 2


def test_rerun_logs_version_paths_readable_as_plain_parquet(spark, tmp_path, caplog):
    for n_rows in (3, 5):
        replace_table(spark.range(n_rows), str(tmp_path))
    current, (superseded,) = get_table_versions(spark, str(tmp_path))
    assert current in caplog.text and superseded in caplog.text
    assert [spark.read.parquet(folder).count() for folder in (current, superseded)] == [
        5,
        3,
    ]


def test_overwriting_store_requires_force(spark, tmp_path, caplog):
    store = str(tmp_path)
    first = users(spark, {1: [99], 2: None}), applications(
        spark, (11, 1), (10, 1), (12, 7)
    )
    second = users(spark, {3: []}), applications(spark, (30, 3))
    assert profile_store.initialize_store(*first, store)
    assert not profile_store.initialize_store(*second, store)
    assert store in caplog.text
    assert read_cards_by_user(spark, store) == {1: [10, 11], 2: []}

    assert profile_store.initialize_store(*second, store, force=True)
    assert read_cards_by_user(spark, store) == {3: [30]}
    assert [card.card_id for card in read_files(spark, f"{store}/cards").collect()] == [
        30
    ]
    assert profile_store.read_counters(spark, store) == {
        "card_count": 1,
        "user_count": 1,
    }


def test_open_cards_extends_card_lists_and_is_idempotent(spark, tmp_path):
    cards = create_input_df(spark, "card_profiles", [{"card_id": 5, "user_id": 1}])
    user_profiles = users(spark, {1: [9, 5, 5, None], 2: None, 3: None})
    card_applications = applications(
        spark, (9, 1), (8, 1), (7, 2), (5, 2), (6, 4), (None, 1)
    )
    store = str(tmp_path)
    expected_cards = {1: [9, 5, 5, None, 8], 2: [7], 3: None}
    merged = profile_store.open_cards(
        cards, user_profiles, card_applications, store
    ).drop("is_new")
    assert read_cards_by_user(spark, store) == expected_cards
    rejected = read_files(spark, f"{store}/refused_applications").select(
        "card_id", "reason"
    )
    assert dict(rejected.collect()) == {
        5: "card_exists",
        6: "unknown_user",
        None: "no_card_id",
    }

    user_profiles = profile_store.read_users(spark, store)
    rerun_result = profile_store.open_cards(
        merged, user_profiles, card_applications, store
    )
    assert_same_rows(
        rerun_result, [card | {"is_new": False} for card in rows_of(merged)]
    )
    assert read_cards_by_user(spark, store) == expected_cards


def test_repeated_and_overlapping_batches_are_deduplicated(data, tmp_path):
    payments = data.table("payments")
    early = payments.filter(col("seq") < 2**33 + 900)
    late = payments.filter(col("seq") > 2**33 + 400)
    for batch in (early, early, late, payments):
        snapshot = profile_store.apply_payments(data.cards(), batch, str(tmp_path))
    assert_same_rows(
        snapshot, run_duckdb_query(data.path, equivalent_sql("card_snapshot"))
    )


def test_out_of_order_batch_is_rejected(spark, data, tmp_path):
    later = create_input_df(spark, "payments", [make_payment(5)])
    profile_store.apply_payments(data.cards(), later, str(tmp_path))
    with pytest.raises(ValueError, match="before seq 5"):
        out_of_order = create_input_df(
            spark, "payments", [make_payment(4), make_payment(6)]
        )
        profile_store.apply_payments(data.cards(), out_of_order, str(tmp_path))


def test_refitted_cards_can_seed_detection(spark, data, tmp_path):
    baseline = create_input_df(
        spark, "payments", [make_payment(1, value=4.0), make_payment(2, value=6.0)]
    )
    state = DetectorState.from_profiles(
        profile_store.refit_cards(data.cards(), baseline, str(tmp_path))
    )
    later = create_input_df(
        spark, "payments", [make_payment(seq, value=30.0 + seq) for seq in range(1, 21)]
    )
    alarms = Detector.of([schemas.TEN_TIMES_AVERAGE]).alarms(later, state)
    assert alarms.select("value", "average").collect() == [(50.0, 5.0)]
