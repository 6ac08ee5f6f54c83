"""Licence notice detection using a paragraph classifier and template matching.

A sparse logistic regression on word unigrams and bigrams labels each paragraph with a licence
family, `unknown` for licence terms of no known family, or `none`. The temperature and the `unknown`
intercept are calibrated on held-out examples. A predicted family is confirmed only if it meets both
the probability and template similarity thresholds; otherwise the paragraph is `unknown`.

The model is small and is embedded in the query as literals, so a scan is a projection of
built-in expressions: no shuffle, no join and no Python on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    get,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cardwatch.functions.planning import pushdown_barrier, nested_literal, let
from cardwatch.llm.bounded import deterministic_uniform
from cardwatch.llm.license_texts import (
    FAMILIES,
    NONE,
    UNKNOWN,
    UNSEEN,
    LicenseFamily,
    generate_training_examples,
)
from cardwatch.llm.linear import (
    Ftrl,
    SparseRows,
    fit_temperature,
    calibration_loss,
    split_for_calibration,
)
from cardwatch.llm.texts import sanitize_text

LINE_BREAK = "\n"
BLANK_LINE = r"\n\s*\n"

# N-grams consisting only of stop words carry no licence signal.
_STOP_WORDS = frozenset(
    "a an and are as at be by for if in is it of on or that the this to was with".split()
)
_OPTIMISER = Ftrl(alpha=0.7, beta=0.5, l1=0.1, l2=0.02, epochs=4)
_UNKNOWN_SHIFTS = np.linspace(-3.0, 3.0, 25)
_NUM_BUCKETS = 2_048


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated `weights` per feature and class, and each class's templates as feature id lists.

    `buckets` is a hash table mapping n-grams to feature ids. Feature 0 is the intercept.
    """

    classes: list[str]
    buckets: list[dict[str, int]]
    weights: list[list[float]]
    templates: list[list[list[int]]]


def train_license_model(
    spark: SparkSession,
    background_df: DataFrame | None = None,
    max_background: int = 2_000,
    families: Mapping[str, LicenseFamily] = FAMILIES,
) -> LicenseModel:
    """Train on the families' reference texts, with optional negatives from `background_df`.

    At most `max_background` background lines are used, excluding any that resemble a template.
    """
    classes = [NONE, UNKNOWN, *families]
    texts, labels = map(list, zip(*generate_training_examples(families)))
    references = [
        (label, text)
        for label, family in families.items()
        for text in family.templates()
    ]
    all_ngrams = _collect_ngrams(spark, [text for _, text in references] + texts)
    template_ngrams = all_ngrams[: len(references)]
    example_ngrams = all_ngrams[len(references) :]
    notice_ngrams = [
        ngrams for ngrams, label in zip(example_ngrams, labels) if label != NONE
    ]
    vocab = _build_feature_index(template_ngrams + notice_ngrams)
    buckets = _build_hash_table(spark, vocab)

    def to_feature_ids(ngrams: list[str]) -> list[int]:
        return sorted(vocab[ngram] for ngram in ngrams if ngram in vocab)

    templates = [[] for _ in classes]
    for (label, _), ngrams in zip(references, template_ngrams):
        templates[classes.index(label)].append(to_feature_ids(ngrams))
    examples = list(map(to_feature_ids, example_ngrams))
    if background_df is not None:
        negatives = _sample_background_features(
            background_df, buckets, templates, max_background
        )
        examples, labels = examples + negatives, labels + [NONE] * len(negatives)
    weights = _fit(
        examples, np.array([*map(classes.index, labels)]), 1 + len(vocab), classes
    )
    return LicenseModel(classes, buckets, weights.round(3).tolist(), templates)


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.75,
    paragraph_break: str = LINE_BREAK,
) -> DataFrame:
    """Split each full text on the `paragraph_break` regex and classify every paragraph.

    Returns one row per input row with `doc_id`, `notices`, the sorted confirmed `families`, and
    `license`: the family of the most probable confirmed notice (ties go to the earliest), falling
    back to `unknown` if there is any notice and `none` otherwise. Each notice has a zero-based
    `paragraph` index, `family`, the `predicted` class, its `probability`, and the `similarity` to
    its closest template. Null or empty texts are `none`. Duplicate rows and null ids are kept.
    """

    def classify(paragraph: Column, position: Column) -> Column:
        def build_notice(features: Column) -> Column:
            notice = _classify_paragraph(
                features, position, model, min_probability, min_similarity
            )
            return when(size(features) > 0, notice)

        return let(_extract_features(paragraph, model.buckets), build_notice)

    def sort_key(notice: Column) -> Column:
        return struct(
            -notice.probability, notice.paragraph, notice.family.alias("family")
        )

    predictions = transform(split(sanitize_text(), paragraph_break), classify)
    notices = F.filter(predictions, lambda notice: notice.predicted != NONE)
    confirmed = F.filter("notices", lambda notice: notice.family != UNKNOWN)
    default = when(size("notices") > 0, UNKNOWN).otherwise(NONE)
    return documents.select(
        "doc_id", pushdown_barrier(notices).alias("notices")
    ).select(
        "doc_id",
        coalesce(array_min(transform(confirmed, sort_key)).family, default).alias(
            "license"
        ),
        sort_array(array_distinct(confirmed.family)).alias("families"),
        "notices",
    )


def _extract_ngrams(paragraph: Column) -> Column:
    """Return lowercased Latin alphanumeric unigrams, then their bigrams; the last bigram is null."""

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, bigrams)

    normalised = replace(lower(paragraph), lit("licenc"), lit("licens"))
    return let(array_remove(split(normalised, r"[^a-z0-9ß-ɏ]+"), ""), add_bigrams)


def _extract_features(paragraph: Column, buckets: list[dict[str, int]]) -> Column:
    table = nested_literal(buckets, "ARRAY<MAP<STRING, INT>>")
    features = transform(
        _extract_ngrams(paragraph), lambda ngram: table[_bucket(ngram)][ngram]
    )
    return array_distinct(array_compact(features))


def _bucket(ngram: Column) -> Column:
    return F.hash(ngram).bitwiseAND(_NUM_BUCKETS - 1)


def _template_similarity(features: Column, templates: Column) -> Column:
    """Return the highest fraction of any one template's n-grams contained in the paragraph."""

    def containment(template: Column) -> Column:
        return try_divide(size(array_intersect(template, features)), size(template))

    return coalesce(array_max(transform(templates, containment)), lit(0.0))


def _classify_paragraph(
    features: Column,
    position: Column,
    model: LicenseModel,
    min_probability: float,
    min_similarity: float,
) -> Column:
    weights = nested_literal(model.weights, "ARRAY<ARRAY<DOUBLE>>")
    templates = nested_literal(model.templates, "ARRAY<ARRAY<ARRAY<INT>>>")

    def add_weights(logits: Column, feature: Column) -> Column:
        return zip_with(logits, weights[feature], lambda total, weight: total + weight)

    def predict(logits: Column) -> Column:
        max_logit = array_max(logits)
        best_index = (array_position(logits, max_logit) - 1).cast("int")
        return struct(
            nested_literal(model.classes, "ARRAY<STRING>")[best_index].alias(
                "predicted"
            ),
            (
                1 / aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - max_logit))
            ).alias("share"),
            _template_similarity(features, templates[best_index]).alias("similarity"),
        )

    def build_notice(pred: Column) -> Column:
        is_confirmed = (pred.share >= min_probability) & (
            pred.similarity >= min_similarity
        )
        return struct(
            position.alias("paragraph"),
            when(is_confirmed, pred.predicted).otherwise(UNKNOWN).alias("family"),
            pred.predicted.alias("predicted"),
            pred.share.alias("probability"),
            pred.similarity.alias("similarity"),
        )

    logits = aggregate(
        features, nested_literal(model.weights[0], "ARRAY<DOUBLE>"), add_weights
    )
    return let(let(logits, predict), build_notice)


def _texts_to_df(spark: SparkSession, texts: list[str]) -> DataFrame:
    text = explode(nested_literal(texts, "ARRAY<STRING>")).alias("text")
    return spark.range(1, numPartitions=1).select(text)


def _collect_ngrams(spark: SparkSession, texts: list[str]) -> list[list[str]]:
    ngrams = array_compact(array_distinct(_extract_ngrams(col("text"))))
    return [row[0] for row in _texts_to_df(spark, texts).select(ngrams).collect()]


def _build_feature_index(ngram_lists: list[list[str]]) -> dict[str, int]:
    """Assign feature ids to the informative n-grams, starting from 1."""
    ngram_words = {
        ngram: set(ngram.split()) for ngrams in ngram_lists for ngram in ngrams
    }
    informative = (
        ngram
        for ngram, words in ngram_words.items()
        if words - _STOP_WORDS and UNSEEN not in words
    )
    return {
        ngram: feature_id for feature_id, ngram in enumerate(sorted(informative), 1)
    }


def _build_hash_table(
    spark: SparkSession, vocab: dict[str, int]
) -> list[dict[str, int]]:
    buckets = [{} for _ in range(_NUM_BUCKETS)]
    hashed_df = _texts_to_df(spark, list(vocab)).select("text", _bucket(col("text")))
    for ngram, bucket in hashed_df.collect():
        buckets[bucket][ngram] = vocab[ngram]
    return buckets


def _sample_background_features(
    documents: DataFrame, buckets: list[dict], templates: list[list], max_lines: int
) -> list[list[int]]:
    """Return features of sampled lines that share n-grams with licences but match no template."""
    sample_df = documents.filter(
        deterministic_uniform("doc_id") * documents.count() < max_lines
    )
    lines_df = sample_df.select(
        explode(split(sanitize_text(), LINE_BREAK)).alias("line")
    )
    features = pushdown_barrier(_extract_features(col("line"), buckets)).alias(
        "features"
    )
    features_df = lines_df.select(xxhash64("line").alias("order"), features)
    all_templates = flatten(nested_literal(templates, "ARRAY<ARRAY<ARRAY<INT>>>"))
    # "license" alone is a third of a two-word name's n-grams, so lines containing it are excluded.
    is_negative = _template_similarity(col("features"), all_templates) < 0.3
    negatives_df = features_df.filter((size("features") > 0) & is_negative)
    return [
        row.features for row in negatives_df.orderBy("order").limit(max_lines).collect()
    ]


def _fit(
    examples: list[list[int]], labels: np.ndarray, n_features: int, classes: list[str]
) -> np.ndarray:
    """Fit the weights, then apply temperature scaling and calibrate the `unknown` intercept."""
    features = np.array([feature for example in examples for feature in (0, *example)])
    offsets = np.cumsum([0, *(1 + len(example) for example in examples)])
    rows = SparseRows(offsets, features, np.ones(len(features)))
    train, held_out = split_for_calibration(labels, every=7)
    weights = _OPTIMISER.fit(rows, labels, train, (n_features, len(classes)))
    weights /= fit_temperature(rows.logits(weights)[held_out], labels[held_out])
    logits = rows.logits(weights)[held_out]
    shifts = np.outer(_UNKNOWN_SHIFTS, np.array(classes) == UNKNOWN)
    weights[0] += min(
        shifts, key=lambda shift: calibration_loss(logits + shift, labels[held_out])
    )
    return weights
