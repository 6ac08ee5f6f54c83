"""Language identification from TF-IDF weighted character n-grams.

Document frequencies are computed over all training documents. A sparse multinomial logistic
regression is trained on a bounded sample with FTRL, then calibrated by temperature scaling on a
held-out split of that sample. Inference is a single pass over the full texts with no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from cardwatch.llm.batches import (
    to_list_array,
    chunked_column,
    iter_chunks,
    list_offsets,
    lengths_to_offsets,
    broadcast_model,
    use_small_batches,
)
from cardwatch.llm.bounded import balanced_sample, class_sizes
from cardwatch.llm.linear import (
    Ftrl,
    SparseRows,
    fit_temperature,
    softmax,
    split_for_calibration,
)
from cardwatch.llm.texts import sanitize_text

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
# Each row counts as at least four bytes, so a chunk's row index and a feature id pack into 32 bits.
_CHUNK_BYTES = 4 << (32 - _FEATURE_BITS)
_CHARACTERS_PER_SORT = 1 << 20
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `slots` maps features to `weights` rows; unused ones share a zero row."""

    languages: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        best_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            rows = _tf_idf(count_ngrams(texts), self.idf)
            logits = rows._replace(features=self.slots.take(rows.features)).logits(
                self.weights
            )
            has_letter = np.diff(rows.offsets) > 0
            probs = softmax(logits[has_letter] / self.temperature)
            best_index[has_letter], score[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays(
            [predicted_languages, score], ["lang_pred", "score"]
        )


def train_language_model(
    documents: DataFrame, max_examples: int = 4_000, optimiser: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language classifier on the `text` of documents with a non-null `lang`.

    The regression uses at most `max_examples` full documents, balanced across languages. Texts
    without letters are ignored. If there are no usable examples, the model has no languages.
    """
    use_small_batches(documents.sparkSession)
    labelled_df = documents.filter(col("lang").isNotNull()).select(
        "doc_id", col("lang").cast("string"), sanitize_text().alias("text")
    )
    idf = _inverse_document_frequencies(labelled_df)
    sample_df = balanced_sample(
        labelled_df, "lang", class_sizes(labelled_df, "lang"), max_examples
    )
    counts, sample_languages = _collect_counts(sample_df)
    languages, labels = np.unique(sample_languages, return_inverse=True)
    slots = np.zeros(_FEATURES, np.intp)
    if not len(languages):
        return LanguageModel([], idf, slots, np.zeros((1, 0)), 1.0)

    seen_features = np.flatnonzero(np.bincount(counts.features))
    rows = _tf_idf(counts, idf)._replace(
        features=np.searchsorted(seen_features, counts.features)
    )
    train, held_out = split_for_calibration(labels)
    weights = optimiser.fit(rows, labels, train, (len(seen_features), len(languages)))
    temperature = fit_temperature(rows.logits(weights)[held_out], labels[held_out])
    is_used = weights.any(axis=1)
    slots[seen_features[is_used]] = 1 + np.arange(is_used.sum())
    pruned = np.vstack([np.zeros(len(languages)), weights[is_used]]).astype(
        np.float32, order="F"
    )
    return LanguageModel(languages.tolist(), idf, slots, pruned, temperature)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the full text's predicted language `lang_pred` and its probability `score`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties are broken by language name. Returns one row per input row.
    """
    predictions_df = documents.select(
        "doc_id", _predict_language(model).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` with at least `min_score`, preserving all columns.

    `languages` defaults to all of the model's languages. Rows predicted as `und` are always dropped.
    """
    prediction = _predict_language(model)
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    return documents.filter(
        prediction.lang_pred.isin(allowed) & (prediction.score >= min_score)
    )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams in each text of a chunk.

    Texts are lowercased and padded, and each run of non-letters collapses to one boundary marker.
    A text without letters has no n-grams.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    starts = lengths_to_offsets(np.fromiter(map(len, padded), np.int64, len(padded)))[
        :-1
    ]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[starts] = np.logical_or.reduceat(is_letter, starts)
    codes = np.where(is_letter, codes, np.uint32(ord(" ")))[keep_mask]
    row_keys = np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS
    rows = np.repeat(row_keys, np.add.reduceat(keep_mask, starts, dtype=np.int64))

    keys, counts = _count_keys(codes, rows)
    for start in range(_CHARACTERS_PER_SORT, len(codes), _CHARACTERS_PER_SORT):
        block_keys, block_counts = _count_keys(codes[start:], rows[start:])
        keys, inverse = np.unique(
            np.concatenate([keys, block_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, block_counts]))
    offsets = np.append(np.searchsorted(keys, row_keys), len(keys))
    return SparseRows(
        offsets, (keys & (_FEATURES - 1)).astype(np.int32), counts.astype(np.float32)
    )


def _count_keys(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start within the first `_CHARACTERS_PER_SORT` characters."""
    codes, rows = (
        values[: _CHARACTERS_PER_SORT + _MAX_NGRAM_LENGTH] for values in (codes, rows)
    )
    hashes = np.zeros(len(codes) + 1, np.uint32)
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = ((hashes[:-1] ^ hashes[:-1] >> 15) + codes[offset:]) * _MULTIPLIER
        in_same_text = rows[: len(hashes)] == rows[offset:]
        in_same_text[_CHARACTERS_PER_SORT:] = False
        keys.append((rows[offset:] | hashes >> (32 - _FEATURE_BITS))[in_same_text])
    return np.unique(np.concatenate(keys), return_counts=True)


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    values = (1 + np.log(counts.values)) * idf.take(counts.features)
    norms = np.sqrt(counts.sums(values**2)).astype(np.float32)
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _inverse_document_frequencies(df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element after the last feature holds the document count.
        totals = np.zeros(_FEATURES + 1, np.int64)
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            rows = count_ngrams(chunk["text"])
            np.add.at(totals, rows.features, 1)
            totals[-1] += np.count_nonzero(np.diff(rows.offsets))
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"feature": nonzero_indices, "documents": totals[nonzero_indices]}
        )

    partial_df = df.select("text").mapInArrow(
        count_partition, "feature BIGINT, documents BIGINT"
    )
    sums = (
        partial_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    totals = np.bincount(
        sums["feature"].to_numpy(), sums["documents"].to_numpy(), _FEATURES + 1
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _collect_counts(sample_df: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect n-gram counts and languages of sampled texts with letters, in deterministic order."""

    def to_count_lists(texts: pa.Array) -> pa.Array:
        offsets, *entries = count_ngrams(texts)
        return to_list_array(
            offsets, pa.StructArray.from_arrays(entries, ["feature", "count"])
        )

    list_type = "ARRAY<STRUCT<feature: INT, count: FLOAT>>"
    ngrams = chunked_column(to_count_lists, col("text"), list_type, _CHUNK_BYTES).alias(
        "grams"
    )
    table = sample_df.select(
        "lang", xxhash64("doc_id", "text").alias("order"), ngrams
    ).toArrow()
    table = table.filter(pc.greater(pc.list_value_length(table["grams"]), 0))
    table = table.sort_by([("order", "ascending"), ("lang", "ascending")])
    count_lists = table["grams"].combine_chunks()
    features, counts = (values.to_numpy() for values in count_lists.flatten().flatten())
    return (
        SparseRows(list_offsets(count_lists), features, counts),
        table["lang"].to_numpy(),
    )


def _predict_language(model: LanguageModel) -> Column:
    get_model = broadcast_model(model)

    def predict(texts: pa.Array) -> pa.Array:
        return get_model().predict(texts)

    return_type = "STRUCT<lang_pred: STRING, score: DOUBLE>"
    return chunked_column(predict, sanitize_text(), return_type, _CHUNK_BYTES)
