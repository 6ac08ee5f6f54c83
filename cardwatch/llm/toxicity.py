"""Toxic passage detection using maximal-scoring segment search.

Each token is scored by its log-odds of occurring in a toxic rather than a clean document, smoothed
with Dirichlet priors. A linear-time scan finds all maximal-scoring segments of a text. An extreme
value distribution fitted on clean texts gives their length-adjusted significance, so a short
passage is not diluted by a long document and a long document is not flagged for its length. The
total surprisal of the significant segments is calibrated to a probability. Scoring is a single pass
with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, broadcast, col, count, greatest, lit

from cardwatch.llm.batches import (
    to_list_array,
    chunked_column,
    iter_chunks,
    flatten_string_lists,
    split_lowercase_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    broadcast_model,
    expand_ranges,
    use_small_batches,
)
from cardwatch.llm.bounded import balanced_sample, class_sizes
from cardwatch.llm.segments import ExtremeValues, maximal_segments
from cardwatch.llm.texts import shingle_hashes, sanitize_text
from cardwatch.sources.folders import checkpointed

_PASSAGE_FIELDS = "first_token: BIGINT, n_tokens: BIGINT, words: STRING, log_odds: DOUBLE, p_value: DOUBLE"
_PREDICTION_SCHEMA = (
    f"STRUCT<score: DOUBLE, passages: ARRAY<STRUCT<{_PASSAGE_FIELDS}>>>"
)
_DEDUP_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class Priors:
    """Priors and hyperparameters for token scoring.

    `pseudo_count` is each token's Dirichlet prior, split between the classes in proportion to size.
    About `marker_tokens` tokens are expected to indicate toxicity, at `marker_odds` times the
    baseline odds; the rest are assumed uninformative. Token prefixes of each length in
    `stem_lengths` are also counted as tokens, so that rare forms of a word pool their counts.
    `drift` is a per-token penalty on a passage's score.
    """

    pseudo_count: float = 2.0
    marker_tokens: int = 50
    marker_odds: float = 50.0
    stem_lengths: tuple[int, ...] = (4, 6)
    drift: float = 0.05


@dataclass(frozen=True)
class TokenOdds:
    """The `toxic` and `clean` document frequencies of each `token` associated with toxicity."""

    counts: pa.Table | None
    toxic_share: float
    n_distinct: int
    priors: Priors

    def marker_logit(self, n_toxic, n_clean):
        """Return the log-odds that a token is a toxicity marker. Accepts arrays or columns."""
        odds = self.priors.marker_odds
        log_norm = math.log(1 + (odds - 1) * self.toxic_share)
        prior = math.log(
            self.priors.marker_tokens / (self.n_distinct + self.priors.marker_tokens)
        )
        return n_toxic * (math.log(odds) - log_norm) - n_clean * log_norm + prior

    def scores(self, tokens: pa.Array, held_out: int | None = None) -> np.ndarray:
        """Return the maximum posterior log-odds over each token and its stems, minus the drift.

        Counts better explained by chance than by a marker get log-odds of 0. For leave-one-out
        scoring, `held_out` is the label of the training document to exclude from the tokens' counts.
        """
        forms, form_ids = _index_token_forms(tokens, self.priors.stem_lengths)
        indices = pc.index_in(forms, self.counts["token"])
        n_toxic, n_clean = (
            np.maximum(
                self.counts[name].take(indices).fill_null(0).to_numpy()
                - (held_out == label),
                0,
            )
            for name, label in (("toxic", 1), ("clean", 0))
        )
        prior = self.priors.pseudo_count
        odds = (n_toxic / self.toxic_share + prior) / (
            n_clean / (1 - self.toxic_share) + prior
        )
        log_odds = np.where(self.marker_logit(n_toxic, n_clean) > 0, np.log(odds), 0.0)
        return log_odds[form_ids].max(axis=0) - self.priors.drift


@dataclass(frozen=True)
class ToxicityModel:
    odds: TokenOdds
    extremes: ExtremeValues
    significance: float
    intercept: float = 0.0
    slope: float = 0.0

    def assess(self, texts: pa.Array) -> pa.StructArray:
        vocab, token_ids, offsets = _tokens(texts)
        segments = maximal_segments(self.odds.scores(vocab)[token_ids], offsets)
        surprisal, evidence = self.weigh(segments.row, segments.score, np.diff(offsets))
        row, start, stop, log_odds = (values[surprisal > 0] for values in segments)
        words = to_list_array(
            lengths_to_offsets(stop - start),
            vocab.take(token_ids[expand_ranges(start, stop)[1]]),
        )
        passages = {
            "first_token": start - offsets[row],
            "n_tokens": stop - start,
            "words": pc.binary_join(words, " "),
            "log_odds": log_odds,
            "p_value": np.exp(-surprisal[surprisal > 0]),
        }
        text_passages = _group_by_text(
            row, len(texts), pa.record_batch(passages).to_struct_array()
        )
        score = _sigmoid(self.intercept + self.slope * evidence)
        return pa.StructArray.from_arrays([score, text_passages], ["score", "passages"])

    def weigh(
        self, row: np.ndarray, log_odds: np.ndarray, n_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's surprisal (0 if not significant) and each text's evidence score."""
        surprisal = self.extremes.surprise(log_odds, n_tokens[row])
        surprisal[surprisal < -math.log(self.significance)] = 0.0
        return surprisal, np.log1p(np.bincount(row, surprisal, len(n_tokens)))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 60_000,
    max_markers: int = 100_000,
    significance: float = 0.1,
    priors: Priors = Priors(),
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labels are sampled, half per class, and the model keeps at most
    `max_markers` tokens. Exact duplicates and most near-duplicates are removed. Calibration uses
    leave-one-out scores. Null or invalid labels and labels with no matching document are ignored.
    With no labels, every text scores 0.5.
    """
    use_small_batches(documents.sparkSession)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    sizes = class_sizes(valid_labels, "toxic")
    sampled_labels = broadcast(
        balanced_sample(valid_labels, "toxic", sizes, max_examples)
    )
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    minhash = array_min(shingle_hashes("text", _DEDUP_SHINGLE_WORDS)).alias("family")
    examples = checkpointed(
        texts.groupBy("toxic", minhash).agg(F.min(sanitize_text()).alias("text"))
    )

    odds = _count_tokens(examples, max_markers, priors)
    scored = _leave_one_out_segments(examples, odds)
    toxic = scored["toxic"].to_numpy()
    n_tokens = scored["n_tokens"].to_numpy()
    row = pc.list_parent_indices(scored["log_odds"]).to_numpy()
    log_odds = pc.list_flatten(scored["log_odds"]).to_numpy()
    null_distribution = ExtremeValues.fit(
        log_odds[toxic[row] == 0], n_tokens[toxic == 0].sum()
    )
    model = ToxicityModel(odds, null_distribution, significance)
    # Reweight downsampled classes to their original size.
    weights = np.array(
        [max(1.0, 2 * sizes.get(label, 0) / max_examples) for label in (0, 1)]
    )
    intercept, slope = _fit_platt_scaling(
        model.weigh(row, log_odds, n_tokens)[1], toxic, weights[toxic]
    )
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the document-level toxicity probability `score`, and toxic `passages`.

    Tokens are lowercased alphanumeric sequences. Each significant passage has `first_token`
    (zero-based), `n_tokens`, `words`, `log_odds` and `p_value`. A null or empty text has no
    passages and therefore gets the minimum score. There is one output row per input row.
    """
    predictions = documents.select(
        "doc_id", _predict_toxicity(model).alias("assessment")
    )
    return predictions.select("doc_id", "assessment.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep only the rows that score below `threshold`, preserving all columns."""
    return documents.filter(_predict_toxicity(model).score < threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    get_model = broadcast_model(model)
    return chunked_column(
        lambda texts: get_model().assess(texts), sanitize_text(), _PREDICTION_SCHEMA
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the vocabulary, each token's index in it, and per-text offsets."""
    words, word_offsets = split_lowercase_words(texts.cast(pa.string()))
    words = words.dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(words.dictionary), r"[^\pL\pM\pN]+")
    tokens, token_offsets = flatten_string_lists(parts)
    tokens = tokens.dictionary_encode()
    word_ids = words.indices.to_numpy()
    parent_indices, positions = expand_ranges(
        token_offsets[word_ids], token_offsets[word_ids + 1]
    )
    token_ids = tokens.indices.to_numpy()[positions]
    return tokens.dictionary, token_ids, np.searchsorted(parent_indices, word_offsets)


def _index_token_forms(
    tokens: pa.Array, stem_lengths: tuple[int, ...]
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct tokens and stems, and an index matrix of shape (form types, tokens)."""
    stems = (pc.utf8_slice_codeunits(tokens, 0, length) for length in stem_lengths)
    suffixed_stems = (pc.binary_join_element_wise(stem, "-", "") for stem in stems)
    forms = pa.concat_arrays([tokens, *suffixed_stems]).dictionary_encode()
    return forms.dictionary, forms.indices.to_numpy().reshape(
        1 + len(stem_lengths), len(tokens)
    )


def _count_tokens(examples: DataFrame, max_markers: int, priors: Priors) -> TokenOdds:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            vocab, token_ids, offsets = _tokens(chunk["text"])
            forms, form_ids = _index_token_forms(vocab, priors.stem_lengths)
            pairs = np.sort(
                offsets_to_parent_indices(offsets) << 32 | form_ids[:, token_ids],
                axis=None,
            )
            row, form = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
            freqs = np.bincount(
                2 * form + chunk["toxic"].to_numpy()[row], None, 2 * len(forms)
            )
            yield pa.record_batch(
                {"token": forms, "toxic": freqs[1::2], "clean": freqs[::2]}
            )

    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    partial_counts = examples.mapInArrow(
        count_partition, "token STRING, toxic BIGINT, clean BIGINT"
    )
    counts = checkpointed(partial_counts.groupBy("token").agg(*sums))
    n_toxic, n_clean, n_distinct = (
        total or 0 for total in counts.agg(*sums, count("*")).first()
    )
    odds = TokenOdds(None, (n_toxic + 1) / (n_toxic + n_clean + 2), n_distinct, priors)
    # A token may become a marker when a clean document is held out.
    logit = odds.marker_logit(col("toxic"), greatest(col("clean") - 1, lit(0)))
    markers = counts.filter(logit > 0).orderBy(logit.desc(), "token").limit(max_markers)
    return replace(odds, counts=markers.toArrow().combine_chunks())


def _leave_one_out_segments(examples: DataFrame, odds: TokenOdds) -> pa.Table:
    """Return each example's label, token count and leave-one-out segment scores."""
    get_odds = broadcast_model(odds)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            vocab, token_ids, offsets = _tokens(chunk["text"])
            scores = np.stack(
                [get_odds().scores(vocab, held_out) for held_out in (0, 1)]
            )
            token_labels = np.repeat(chunk["toxic"].to_numpy(), np.diff(offsets))
            segments = maximal_segments(scores[token_labels, token_ids], offsets)
            log_odds = _group_by_text(segments.row, len(chunk), segments.score)
            yield pa.record_batch(
                {
                    "toxic": chunk["toxic"],
                    "n_tokens": np.diff(offsets),
                    "log_odds": log_odds,
                }
            )

    return examples.mapInArrow(
        score_partition, "toxic INT, n_tokens BIGINT, log_odds ARRAY<DOUBLE>"
    ).toArrow()


def _fit_platt_scaling(
    evidence: np.ndarray, labels: np.ndarray, weight: np.ndarray
) -> tuple[float, float]:
    """Fit a non-decreasing logistic curve to Platt's smoothed targets using Newton's method."""
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    target = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.stack([np.ones(len(evidence)), evidence])
    ridge = 1e-3

    def loss(coef: np.ndarray) -> float:
        logits = coef @ inputs
        return (
            weight @ (np.logaddexp(0, logits) - target * logits)
            + ridge * coef @ coef / 2
        )

    coef = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(coef @ inputs)
        hessian = (inputs * weight * probs * (1 - probs)) @ inputs.T + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs @ (weight * (probs - target)) + ridge * coef
        )
        if np.abs(step).max() < 1e-7:
            break
        coef = min(
            (coef - step / 4**n_backtracks for n_backtracks in range(4)), key=loss
        )
    if coef[1] < 0:
        return _fit_platt_scaling(np.zeros(len(evidence)), labels, weight)
    return float(coef[0]), float(coef[1])


def _group_by_text(
    row: np.ndarray, n_texts: int, items: pa.Array | np.ndarray
) -> pa.ListArray:
    return to_list_array(np.searchsorted(row, np.arange(n_texts + 1)), items)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
