"""Jobs that train a model, save it as `model` in the output directory, and apply the saved copy."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardwatch.models import classifiers, features, scenarios, segments
from cardwatch.operators.detection import DetectorState
from cardwatch.operators.validation import valid_payments
from cardwatch.sources.folders import checkpointed
from cardwatch.sources.tables import get_next_version_path, replace_table


def score_anomalies(
    payments: DataFrame, profiles: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on payments before the cutoff and score those at or after it.

    Writes and returns the `scores` table, and writes evaluation metrics to `quality`.
    """
    train_df, test_df = _train_test_split(payments, profiles, cutoff)
    model = PipelineModel.load(
        _save_model(classifiers.train_anomaly_model(train_df), output_dir)
    )
    scored = classifiers.with_score(test_df, model).select(
        "seq", "card_id", "anomaly", "score"
    )
    scores = replace_table(scored, f"{output_dir}/scores")
    replace_table(classifiers.evaluate_scores(scores), f"{output_dir}/quality")
    return scores


def classify_scenarios(
    payments: DataFrame, profiles: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on payments before the cutoff and classify the anomalies at or after it.

    Writes and returns the `scenarios` table. Also saves the `confusion` matrix and `forest` model.
    """
    train_df, test_df = _train_test_split(payments, profiles, cutoff)
    model = replace_table(
        scenarios.train_scenario_model(train_df), f"{output_dir}/model"
    )
    forest = PipelineModel.load(
        _save_model(scenarios.train_group_forest(train_df), output_dir, "forest")
    )
    predictions = scenarios.with_predicted_scenario(
        test_df.filter("anomaly"), model, forest
    )
    predictions = predictions.select("seq", "card_id", "scenario", "predicted")
    predictions = replace_table(predictions, f"{output_dir}/scenarios")
    replace_table(
        scenarios.scenario_confusion_matrix(predictions), f"{output_dir}/confusion"
    )
    return predictions


def train_for_stream(payments: DataFrame, output_dir: str) -> tuple[str, DetectorState]:
    """Train on the full archive and return the model path and the final feature state."""
    features_df, state = features.with_features(valid_payments(payments))
    return _save_model(classifiers.train_anomaly_model(features_df), output_dir), state


def segment_cards(payments: DataFrame, output_dir: str) -> DataFrame:
    """Cluster the cards; write and return `segments`, with each card's usage and `segment` ID."""
    usage = checkpointed(segments.compute_card_usage(valid_payments(payments)))
    model = PipelineModel.load(_save_model(segments.train_segments(usage), output_dir))
    segmented = model.transform(usage).select(*usage.columns, "segment")
    return replace_table(segmented, f"{output_dir}/segments")


def _train_test_split(
    payments: DataFrame, profiles: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    initial_state = features.state_from_profiles(profiles)
    features_df, _ = features.with_features(valid_payments(payments), initial_state)
    is_train = col("ts") < lit(cutoff)
    return features_df.filter(is_train), features_df.filter(~is_train)


def _save_model(model: PipelineModel, output_dir: str, name: str = "model") -> str:
    path = get_next_version_path(SparkSession.active(), f"{output_dir}/{name}")
    model.save(path)
    return path
