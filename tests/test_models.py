"""Held-out model accuracy and checks for label leakage and look-ahead bias."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from cardwatch.jobs import training
from cardwatch.models import classifiers, features
from cardwatch.plans import models
from cardwatch.plans.data_folder import DataFolder
from cardwatch.plans.models import TRAINING_CUTOFF
from cardwatch.sources.tables import read_files
from cardwatch.streaming.scoring import score_messages
from tests.support import brute_decoding
from tests.support.awkward import generate_edge_case_tables
from tests.support.brute_rules import group_by_key, get_valid_payments
from tests.support.builders import create_input_df, make_payment, write_data_folder
from tests.support.compare import assert_same_rows, rows_of, read_table_rows
from tests.support.feeding import feed_in_batches

AFTER_CUTOFF = 1e7


def roc_auc(scored):
    normal = sorted(row["score"] for row in scored if row["anomaly"] is False)
    anomalous = [row["score"] for row in scored if row["anomaly"]]
    twice_u_statistic = sum(
        bisect_left(normal, score) + bisect_right(normal, score) for score in anomalous
    )
    return twice_u_statistic / 2 / len(normal) / len(anomalous)


def test_anomaly_scores_are_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    scored = rows_of(models.anomaly_classifier(spark, sample_dir))
    holdout = [
        p
        for p in get_valid_payments(read_table_rows(sample_dir, "payments"))
        if p["ts"] >= TRAINING_CUTOFF
    ]
    assert sorted(row["seq"] for row in scored) == [
        payment["seq"] for payment in holdout
    ]
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert roc_auc(scored) > 0.9

    data = DataFolder(spark, sample_dir)
    flipped_label = col("anomaly") != (col("ts") >= lit(TRAINING_CUTOFF))
    relabelled = (
        data.table("payments").repartition(3).withColumn("anomaly", flipped_label)
    )
    output = str(tmp_path)
    rescored = rows_of(
        training.score_anomalies(relabelled, data.cards(), TRAINING_CUTOFF, output)
    )
    before, after = (
        {row["seq"]: row["score"] for row in rows} for rows in (scored, rescored)
    )
    assert before == after
    metrics = read_files(spark, f"{tmp_path}/quality").first()
    assert metrics.roc_auc == pytest.approx(roc_auc(rescored), abs=0.005)


def test_scenario_classifier_is_accurate(spark, sample_dir, tmp_path):
    data = DataFolder(spark, sample_dir)
    payments = data.table("payments")
    predictions = training.classify_scenarios(
        payments, data.cards(), TRAINING_CUTOFF, str(tmp_path)
    )
    correct = [
        row.predicted == row.scenario for row in predictions.collect() if row.scenario
    ]
    assert len(correct) >= 100 and sum(correct) / len(correct) > 0.7
    confusion = read_files(spark, f"{tmp_path}/confusion").where("scenario = predicted")
    assert sum(row.n_payments for row in confusion.collect()) == sum(correct)


@pytest.mark.parametrize(
    ("label", "predicted"), [(True, "skimming"), (False, None), (None, None)]
)
def test_training_on_fewer_than_two_classes(spark, tmp_path, label, predicted):
    payments = [
        make_payment(seq, anomaly=label, anomaly_type=" Skimming") for seq in range(3)
    ]
    payments += [
        make_payment(3, AFTER_CUTOFF, anomaly=True),
        make_payment(4, AFTER_CUTOFF, value=1e308),
    ]
    folder = write_data_folder(tmp_path, payments=payments)
    assert [
        row.score for row in models.anomaly_classifier(spark, folder).collect()
    ] == [0, 0]
    assert models.anomaly_type_classifier(spark, folder).collect() == [
        (3, 1, None, predicted)
    ]


def test_features_do_not_look_ahead(spark, awkward_dir, small_segments):
    payments = DataFolder(spark, awkward_dir).valid_payments()
    is_early = col("seq") < 2**33 + 1200
    full_history_features, _ = features.with_features(payments)
    point_in_time_features, _ = features.with_features(payments.where(is_early))
    assert_same_rows(
        full_history_features.where(is_early), rows_of(point_in_time_features)
    )


def test_outliers_are_found_without_labels(spark, sample_dir):
    scored = rows_of(models.outlier_scores(spark, sample_dir))
    labels = {
        payment["seq"]: payment["anomaly"]
        for payment in read_table_rows(sample_dir, "payments")
    }
    assert roc_auc([row | {"anomaly": labels[row["seq"]]} for row in scored]) > 0.85


def test_flags_exactly_top_one_percent_of_outlier_scores(spark, data_dir):
    scored = models.outlier_scores(spark, data_dir).collect()
    scored.sort(key=lambda row: (-row.score, row.seq))
    assert len(scored) == len(get_valid_payments(read_table_rows(data_dir, "payments")))
    assert all(math.isfinite(row.score) for row in scored)
    n_top = math.ceil(len(scored) / 100)
    assert [row.is_top for row in scored] == [
        rank < n_top for rank in range(len(scored))
    ]


def test_card_segments_form_compact_clusters(spark, sample_dir, tmp_path):
    payments = DataFolder(spark, sample_dir).table("payments")
    cards = training.segment_cards(payments, str(tmp_path))
    expected_usage = [
        {
            "card_id": card_id,
            "n_payments": len(card_payments),
            "mean_amount": sum(abs(p["value"]) for p in card_payments)
            / len(card_payments),
            "low_share": sum(p["value"] < 100 for p in card_payments)
            / len(card_payments),
        }
        for card_id, card_payments in group_by_key(
            get_valid_payments(rows_of(payments)), "card_id"
        ).items()
    ]
    assert_same_rows(cards.drop("segment"), expected_usage)

    cards_pdf = cards.toPandas()
    points = np.c_[
        np.log(cards_pdf.n_payments),
        np.log1p(cards_pdf.mean_amount),
        cards_pdf.low_share,
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[cards_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cards_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[cards_pdf.index, cards_pdf.segment].sum()
        <= 0.4 * (points**2).sum()
    )
    (model_path,) = tmp_path.glob("model/*")
    assert len(PipelineModel.load(str(model_path)).stages[-1].clusterCenters()) == 6


@pytest.mark.parametrize("n_cards", [1, 3])
def test_cards_with_identical_usage_share_a_segment(spark, tmp_path, n_cards):
    folder = write_data_folder(
        tmp_path, payments=[make_payment(n, card_id=n) for n in range(n_cards)]
    )
    assert [row.segment for row in models.card_segments(spark, folder).collect()] == [
        0
    ] * n_cards


def test_streaming_scores_are_accurate(spark, sample_dir):
    scored = rows_of(models.stream_model_scoring(spark, sample_dir))
    payments = brute_decoding.live_payments(
        read_table_rows(sample_dir, "topic_messages")
    )
    positions = sorted((row["msg_seq"], row["item_pos"]) for row in scored)
    assert positions == [payment["seq"] for payment in payments]
    assert roc_auc(scored) > 0.9


def test_streaming_scores_match_batch_scores_across_restarts(
    spark, awkward_dir, tmp_path
):
    log = generate_edge_case_tables()["topic_messages"]
    archive = DataFolder(spark, awkward_dir)
    model_path, state = training.train_for_stream(
        archive.table("payments"), str(tmp_path)
    )

    def start_job(data, job):
        return score_messages(data.stream("topic_messages"), model_path, job, state)

    stream_result = feed_in_batches(spark, tmp_path, {"topic_messages": log}, start_job)
    stream_scores = [
        row.score for row in stream_result.orderBy("msg_seq", "item_pos").collect()
    ]

    archived = get_valid_payments(read_table_rows(awkward_dir, "payments"))
    history = enumerate(archived + brute_decoding.live_payments(log))
    unlabelled = [payment | {"seq": seq, "anomaly": None} for seq, payment in history]
    features_df, _ = features.with_features(
        create_input_df(spark, "payments", unlabelled)
    )
    batch_result = classifiers.with_score(features_df, PipelineModel.load(model_path))
    assert len(set(stream_scores)) > 10
    assert (
        stream_scores
        == [row.score for row in batch_result.orderBy("seq").collect()][len(archived) :]
    )


def test_classifier_learns_rare_scenarios_among_many_classes(spark, tmp_path):
    def make_anomaly(seq, seconds, class_id):
        fields = {"card_id": seq, "user_id": seq, "value": 1000.0 + class_id}
        return make_payment(
            seq, seconds, anomaly=True, anomaly_type=f"kind {class_id}", **fields
        )

    class_ids = [
        class_id for class_id in range(450) for _ in range(1 if class_id >= 100 else 4)
    ]
    payments = [
        make_anomaly(seq, 0, class_id) for seq, class_id in enumerate(class_ids)
    ]
    payments += [
        make_anomaly(10_000 + class_id, AFTER_CUTOFF, class_id)
        for class_id in range(450)
    ]
    folder = write_data_folder(tmp_path, payments=payments)
    predictions = rows_of(models.anomaly_type_classifier(spark, folder))
    assert len(predictions) == 450 and all(
        row["predicted"] == row["scenario"] for row in predictions
    )
