"""Queries that train models on the archive and run inference."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cardwatch.jobs import training
from cardwatch.models import features, outliers
from cardwatch.plans.data_folder import DataFolder
from cardwatch.streaming.scoring import score_messages

TRAINING_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


def anomaly_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on labelled payments before `cutoff` and predict anomaly probability for the rest."""
    data = DataFolder(spark, data_dir)
    output_dir = data.new_output("anomaly-model")
    return training.score_anomalies(
        data.table("payments"), data.cards(), cutoff, output_dir
    )


def anomaly_type_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on labelled anomalies before `cutoff` and predict the fraud scenario for the rest."""
    data = DataFolder(spark, data_dir)
    output_dir = data.new_output("scenario-model")
    return training.classify_scenarios(
        data.table("payments"), data.cards(), cutoff, output_dir
    )


def outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised outlier score for each payment and flag the top 1%."""
    unlabelled = (
        DataFolder(spark, data_dir).valid_payments().drop("anomaly", "anomaly_type")
    )
    payment_features, _ = features.with_features(unlabelled)
    return outliers.outlier_scores(payment_features)


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into six segments by payment frequency and amount."""
    data = DataFolder(spark, data_dir)
    return training.segment_cards(data.table("payments"), data.new_output("segments"))


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming payments with a model trained on the full archive."""
    data = DataFolder(spark, data_dir)
    model, initial_state = training.train_for_stream(
        data.table("payments"), data.new_output("live-model")
    )
    messages = data.stream("topic_messages")
    job = data.new_job("scoring")
    return score_messages(messages, model, job, initial_state).final()
