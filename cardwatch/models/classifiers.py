"""A random forest classifier that predicts the sender's anomaly label from `FEATURES`.

The model is a Spark ML pipeline and uses standard pipeline persistence.
"""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    get,
    try_divide,
    when,
    zeroifnull,
)

from cardwatch.models.features import FEATURES

_MISSING = -1.0
_ROWS_PER_TRAINING_TASK = 500_000
_MIN_TRAINING_TASKS = 8
_SCORE_LEVELS = 10_000


def train_anomaly_model(features: DataFrame) -> PipelineModel:
    """Train a binary anomaly classifier on all labelled payments."""
    labelled = features.withColumn("label", col("anomaly").cast("double"))
    return train_forest(labelled)


def with_score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `score`, from 0 to 1. It is always 0 if the training data did not contain both classes."""
    score = zeroifnull(get("votes", 1))
    return with_votes(features, model).select(*features.columns, score.alias("score"))


def train_forest(features: DataFrame) -> PipelineModel:
    """Train a random forest to predict the class index `label`, skipping unlabelled rows."""
    return PipelineModel(_fit_forest(features))


def with_votes(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `votes`, the class probabilities. It is empty if training saw fewer than two classes."""
    predictions = model.transform(features.fillna(_MISSING, FEATURES))
    has_forest = "probability" in predictions.columns
    votes = (
        vector_to_array(col("probability"))
        if has_forest
        else array().cast("array<double>")
    )
    return predictions.select(*features.columns, votes.alias("votes"))


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for labelled payments: class counts, ROC AUC, precision and recall.

    Precision and recall treat a score of at least 0.5 as a positive prediction.
    """
    buckets = scored.groupBy(floor(col("score") * _SCORE_LEVELS).alias("level")).agg(
        count_if("anomaly").alias("anomalous"),
        count_if(~col("anomaly")).alias("normal"),
    )
    anomalous = col("anomalous")
    normal = col("normal")
    # There is at most one row per score bucket, so an unpartitioned window is safe.
    negatives_below = F.sum(normal).over(Window.orderBy("level")) - normal / 2
    is_flagged = col("level") >= _SCORE_LEVELS / 2
    true_positives = F.sum(when(is_flagged, anomalous).otherwise(0))
    n_pairs = F.sum(anomalous).cast("double") * F.sum(normal)
    return buckets.withColumn("outranked", negatives_below).agg(
        F.sum(anomalous).alias("n_true"),
        F.sum(normal).alias("n_false"),
        try_divide(F.sum(anomalous * col("outranked")), n_pairs).alias("roc_auc"),
        try_divide(true_positives, F.sum(when(is_flagged, anomalous + normal))).alias(
            "precision"
        ),
        try_divide(true_positives, F.sum(anomalous)).alias("recall"),
    )


def _fit_forest(df: DataFrame) -> list[Transformer]:
    """Fit the stages that predict `label`, or a constant predictor given fewer than two classes."""
    labelled = (
        df.dropna(subset="label").select("seq", "label", *FEATURES).fillna(_MISSING)
    )
    n_rows, min_label, max_label = labelled.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return [_constant_transformer("0D AS prediction")]
    # The forest samples per partition, so fixed partitioning and order make training reproducible.
    n_partitions = max(_MIN_TRAINING_TASKS, n_rows // _ROWS_PER_TRAINING_TASK)
    partitioned = labelled.repartition(n_partitions, "seq").sortWithinPartitions("seq")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": int(max_label) + 1}}
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = assembler.transform(partitioned.withMetadata("label", label_metadata))
    training = training.select("label", "features").persist()
    try:
        forest = RandomForestClassifier(
            numTrees=12, maxDepth=8, maxBins=64, seed=1
        ).fit(training)
    finally:
        training.unpersist()
    return [assembler, forest]


def _constant_transformer(select_expr: str) -> Transformer:
    return SQLTransformer(statement=f"SELECT *, {select_expr} FROM __THIS__")
