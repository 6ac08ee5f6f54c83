"""Classify the fraud scenario of an anomalous payment from its `FEATURES`.

Labels are free text, so their cardinality is unbounded and may be too high for a random forest.
Scenarios are therefore hashed into a fixed number of buckets, which the forest predicts. Naive
Bayes scores each scenario to distinguish those within a bucket, and the two scores are multiplied.
The Naive Bayes model is a table with one row of aggregates per scenario, which is never collected
or explicitly broadcast.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    signum,
    struct,
    transform,
    var_pop,
    zeroifnull,
    zip_with,
)

from cardwatch.functions.labels import is_anomaly, scenario
from cardwatch.models.classifiers import train_forest, with_votes
from cardwatch.models.features import FEATURES
from cardwatch.sources.folders import checkpointed

# Features are modelled with a Student's t-distribution, whose heavy tails are robust to outliers.
_DEGREES_OF_FREEDOM = 2
# Variance smoothing: this fraction of a feature's pooled variance is added for each scenario.
_SHARED_VARIANCE = 0.003
_MIN_VARIANCE = 1e-12
_MIN_SHARE = 0.01
_SCENARIOS_PER_BLOCK = 200
_NUM_GROUPS = 64
# Naive Bayes treats correlated features as independent, so the forest's vote gets a higher weight.
_VOTE_WEIGHT = 3.0
_MIN_VOTE = 0.002


def train_group_forest(features_df: DataFrame) -> PipelineModel:
    """Train a random forest to predict the scenario hash bucket of labelled anomalies."""
    return train_forest(
        _filter_labelled_anomalies(features_df).withColumn(
            "label", _hash_bucket(col("scenario")) * 1.0
        )
    )


def train_scenario_model(features_df: DataFrame) -> DataFrame:
    """Compute each scenario's payment count and feature distributions from labelled anomalies."""
    labelled = _filter_labelled_anomalies(features_df)
    moments = [
        struct(
            (count(value) / count("*")).alias("present"),
            zeroifnull(avg(value)).alias("mean"),
            zeroifnull(var_pop(value)).alias("variance"),
        )
        for value in _log_scaled_features()
    ]
    counts = count("*").alias("n_payments")
    model = checkpointed(
        labelled.groupBy("scenario").agg(counts, array(*moments).alias("features"))
    )
    weight = col("n_payments")
    features = [col("features")[i] for i in range(len(FEATURES))]
    pooled = model.agg(
        *(F.sum(weight * f.variance) / F.sum(weight) for f in features)
    ).first()
    floors = (
        _SHARED_VARIANCE * (variance or 0.0) + _MIN_VARIANCE for variance in pooled
    )
    smoothed = (
        f.withField("variance", f.variance + floor)
        for f, floor in zip(features, floors)
    )
    return model.withColumn("features", array(*smoothed))


def with_predicted_scenario(
    features_df: DataFrame, model: DataFrame, forest: PipelineModel
) -> DataFrame:
    """Add the labelled `scenario` and the most likely one as `predicted`; null if there is none.

    Each payment is joined to every block of scenarios. The join is salted on `lane`, with the
    blocks replicated for each salt value.
    """
    n_salts = int(features_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = 1 + model.count() // _SCENARIOS_PER_BLOCK
    blocks = (
        model.groupBy(pmod(F.hash("scenario"), lit(n_blocks)).alias("block"))
        .agg(collect_list(struct("*")).alias("candidates"))
        .withColumn("lane", explode(sequence(lit(0), lit(n_salts - 1))))
    )
    votes_df = with_votes(
        features_df.withColumn("inputs", array(*_log_scaled_features())), forest
    )
    candidates_df = votes_df.select(
        *("seq", "inputs", "votes"),
        pmod(F.hash("seq"), lit(n_salts)).alias("lane"),
        explode(sequence(lit(0), lit(n_blocks - 1))).alias("block"),
    ).join(blocks, ["block", "lane"])
    best_scenario = F.max(array_max(transform("candidates", _score_candidate)))[
        "scenario"
    ]
    predictions = candidates_df.groupBy("seq").agg(best_scenario.alias("predicted"))
    joined = features_df.withColumn("scenario", scenario()).join(
        predictions, "seq", "left"
    )
    return joined.select(*features_df.columns, "scenario", "predicted")


def scenario_confusion_matrix(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("scenario", "predicted").agg(
        count("*").alias("n_payments")
    )


def _filter_labelled_anomalies(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("scenario", scenario()).filter(
        is_anomaly() & isnotnull("scenario")
    )


def _hash_bucket(label: Column) -> Column:
    return pmod(F.hash(label), lit(_NUM_GROUPS))


def _log_scaled_features() -> list[Column]:
    """Apply a signed log transform to the features, since they span many orders of magnitude."""
    return [signum(name) * log1p(F.abs(name)) for name in FEATURES]


def _score_candidate(candidate: Column) -> Column:
    def log_likelihood(value: Column, stats: Column) -> Column:
        distance = F.pow(value - stats.mean, 2) / (_DEGREES_OF_FREEDOM * stats.variance)
        log_density = (
            -(log(stats.variance) + (_DEGREES_OF_FREEDOM + 1) * log1p(distance)) / 2
        )
        log_prob_missing = log(1 - stats.present + _MIN_SHARE)
        return coalesce(log(stats.present + _MIN_SHARE) + log_density, log_prob_missing)

    log_likelihoods = zip_with("inputs", candidate.features, log_likelihood)
    score = aggregate(
        log_likelihoods, log(candidate.n_payments), lambda acc, x: acc + x
    )
    vote = zeroifnull(get("votes", _hash_bucket(candidate.scenario)))
    score += _VOTE_WEIGHT * log(vote + _MIN_VOTE)
    return struct(score.alias("score"), candidate.scenario.alias("scenario"))
