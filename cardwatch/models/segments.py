"""Cluster cards by usage so that thresholds can be set per segment."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from cardwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Cap the mean: extreme amounts can overflow to infinity, which would break scaling for all cards.
_LOG_FEATURES_SQL = """
    SELECT *, ln(n_payments) AS log_payments, log1p(least(mean_amount, 1e308)) AS log_amount
    FROM __THIS__
"""


def compute_card_usage(
    payments: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each card's payment count, mean absolute amount, and share of no-PIN payments."""
    return payments.groupBy("card_id").agg(
        count("*").alias("n_payments"),
        avg(F.abs("value")).alias("mean_amount"),
        (count_if(col("value") < limits.pin_value) / count("*")).alias("low_share"),
    )


def train_segments(usage: DataFrame, n_segments: int = 6) -> PipelineModel:
    """Fit a scaling and k-means pipeline that adds a `segment` column to card usage."""
    if len(usage.drop("card_id").distinct().take(2)) < 2:
        # Spark's k-means fails with fewer than two distinct points.
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")]
        )
    stages = [
        SQLTransformer(statement=_LOG_FEATURES_SQL),
        VectorAssembler(
            inputCols=["log_payments", "log_amount", "low_share"], outputCol="point"
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=n_segments, predictionCol="segment", maxIter=60, tol=2e-3, seed=1),
    ]
    return Pipeline(stages=stages).fit(usage)
