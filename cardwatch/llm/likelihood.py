"""Score documents by their marginal probability under a subword lattice.

Pieces never span whitespace, so a document's lattice is the concatenation of its word lattices and
its probability is the product of the word probabilities. The forward algorithm therefore runs once
per distinct word in the corpus. Scores for the most frequent words are broadcast and summed
map-side; the remaining words cannot be hot keys and are looked up with a join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from cardwatch.llm.batches import (
    to_list_array,
    chunked_column,
    iter_chunks,
    split_lowercase_words,
    lengths_to_offsets,
    broadcast_model,
    use_small_batches,
)
from cardwatch.llm.lattice import END, PieceModel
from cardwatch.llm.texts import sanitize_text
from cardwatch.sources.folders import checkpointed

_TEXT_CHUNK_BYTES = 5 << 20
# A lattice needs on the order of a hundred bytes of memory per input byte.
_LATTICE_CHUNK_BYTES = 128 << 10
_BYTES_PER_WORD = 32
_MEASURES = ("n_known", "base_score", "score")


def score_documents(
    documents: DataFrame,
    is_training: Column,
    vocabulary: PieceModel,
    refits: int = 2,
    prior_weight: float = 1_000.0,
    smoothing: float = 0.1,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Compute each document's log10 probability, training on the rows matching `is_training`.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The set of
    pieces is fixed by `vocabulary`. Piece scores are fitted to the training tokens with `refits`
    iterations of expectation-maximisation, or used unchanged if `refits` is zero.

    Returns one row per input row with `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `score` (the lattice score) and `base_score` (a unigram baseline with additive
    `smoothing`). Null or empty text yields only the end token. Duplicate rows all count in
    training, a null `is_training` is treated as false, and rows with a null `doc_id` are scored
    normally. With no training rows, the vocabulary's original scores are used. `broadcast_bytes`
    does not affect the results.
    """
    use_small_batches(documents.sparkSession)
    text = sanitize_text().alias("text")
    training_flag = coalesce(is_training, lit(False)).alias("trains")
    token_counts = checkpointed(_count_tokens(documents.select(text, training_flag)))
    train_tokens, distinct_tokens, min_level = _summarise_token_counts(
        token_counts, broadcast_bytes
    )

    model = vocabulary
    for _ in range(refits):
        model = vocabulary.updated(_expected_counts(token_counts, model), prior_weight)
    smoothed_prob = (col("trained") + smoothing) / (
        train_tokens + smoothing * (distinct_tokens + 1)
    )
    token_scores = token_counts.select(
        "token",
        "level",
        (col("trained") > 0).cast("double").alias("n_known"),
        log10(smoothed_prob).alias("base_score"),
        _log10_likelihood(col("token"), model).alias("score"),
    )
    token_scores = checkpointed(token_scores)
    frequent_scores = (
        token_scores.filter(col("level") >= min_level).drop("level").toArrow()
    )
    rare_scores = token_scores.filter(col("level") < min_level).drop("level")

    # Key on id and text hash so that documents with duplicate or null ids are summed separately.
    digest = xxhash64("text").alias("digest")
    keyed_docs = documents.select(col("doc_id").cast("bigint"), digest, text)
    return _add_rare_token_scores(
        _score_frequent_tokens(keyed_docs, frequent_scores), rare_scores
    ).select(
        "doc_id",
        col("n_tokens").cast("bigint"),
        col("n_known").cast("bigint"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise and dictionary-encode texts, returning (dictionary, codes, per-text offsets)."""
    words, offsets = split_lowercase_words(texts)
    encoded = words.dictionary_encode()
    dictionary = pa.concat_arrays([encoded.dictionary, pa.array([END], words.type)])
    codes = np.insert(encoded.indices.to_numpy(), offsets[1:], len(dictionary) - 1)
    return dictionary, codes, offsets + np.arange(len(offsets))


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Compute each token's training count and its corpus-wide log-frequency bucket (`level`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
            dictionary, codes, offsets = _tokens(chunk["text"])
            is_training = np.repeat(
                chunk["trains"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            n_train = np.bincount(codes[is_training], minlength=len(dictionary))
            n_total = np.bincount(codes)
            yield pa.record_batch(
                {"token": dictionary, "trained": n_train, "seen": n_total}
            )

    partial_counts = texts.mapInArrow(
        count_partition, "token STRING, trained BIGINT, seen BIGINT"
    )
    level = floor(8 * log2(F.sum("seen"))).alias("level")
    return partial_counts.groupBy("token").agg(F.sum("trained").alias("trained"), level)


def _summarise_token_counts(
    token_counts: DataFrame, broadcast_bytes: int
) -> tuple[int, int, int]:
    """Return the total and distinct training token counts and the minimum level to broadcast."""
    level_stats = token_counts.groupBy("level").agg(
        F.sum("trained").alias("tokens"),
        count_if(col("trained") > 0).alias("distinct"),
        F.sum(octet_length("token") + _BYTES_PER_WORD).alias("size"),
    )
    levels = sorted(level_stats.collect(), reverse=True)
    cumulative_sizes = np.cumsum([row.size for row in levels])
    levels_over_limit = (
        row.level
        for row, size in zip(levels, cumulative_sizes)
        if size > broadcast_bytes
    )
    min_level = next(levels_over_limit, -1) + 1
    return (
        sum(row.tokens for row in levels),
        sum(row.distinct for row in levels),
        min_level,
    )


def _expected_counts(token_counts: DataFrame, model: PieceModel) -> np.ndarray:
    get_model = broadcast_model(model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(get_model().pieces))
        for chunk in iter_chunks(batches, "token", _LATTICE_CHUNK_BYTES):
            expected += get_model().expected_counts(
                chunk["token"], chunk["trained"].to_numpy()
            )
        piece_ids = np.flatnonzero(expected)
        yield pa.record_batch({"piece": piece_ids, "expected": expected[piece_ids]})

    train_counts = token_counts.filter(col("trained") > 0).select("token", "trained")
    partial_counts = train_counts.mapInArrow(
        run_e_step, "piece BIGINT, expected DOUBLE"
    )
    totals = (
        partial_counts.groupBy("piece")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["expected"].to_numpy(), len(model.pieces)
    )


def _log10_likelihood(token: Column, model: PieceModel) -> Column:
    get_model = broadcast_model(model)

    def score_tokens(tokens: pa.Array) -> pa.Array:
        return pa.array(get_model().log_likelihoods(tokens) / math.log(10))

    return chunked_column(score_tokens, token, "DOUBLE", _LATTICE_CHUNK_BYTES)


def _score_frequent_tokens(
    keyed_docs: DataFrame, frequent_scores: pa.Table
) -> DataFrame:
    """For each row, count the tokens, sum the frequent-token measures and list `rare` tokens."""
    get_lookup = broadcast_model(frequent_scores.combine_chunks())

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
            dictionary, codes, offsets = _tokens(chunk["text"])
            lookup_indices = pc.index_in(dictionary, get_lookup()["token"])
            is_rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)[codes]
            columns = {
                "doc_id": chunk["doc_id"],
                "digest": chunk["digest"],
                "n_tokens": np.diff(offsets),
                "rare": to_list_array(
                    lengths_to_offsets(is_rare)[offsets],
                    dictionary.take(codes[is_rare]),
                ),
            }
            for name in _MEASURES:
                values = (
                    get_lookup()[name].take(lookup_indices).fill_null(0.0).to_numpy()
                )
                columns[name] = np.add.reduceat(values[codes], offsets[:-1])
            yield pa.record_batch(columns)

    schema = "doc_id BIGINT, digest BIGINT, n_tokens BIGINT, rare ARRAY<STRING>"
    return keyed_docs.mapInArrow(
        score_partition, schema + "".join(f", {name} DOUBLE" for name in _MEASURES)
    )


def _add_rare_token_scores(
    partial_scores: DataFrame, rare_scores: DataFrame
) -> DataFrame:
    # Carry the partial sums through the join on a sentinel key that matches no word and varies
    # by row to avoid skew.
    sentinel = concat_ws(" ", lit(""), "doc_id", "digest")
    exploded = posexplode(array_prepend("rare", sentinel)).alias("position", "token")
    partial_sums = when(col("position") == 0, struct("n_tokens", *_MEASURES)).alias(
        "so_far"
    )
    occurrences = partial_scores.select("*", exploded).select(
        "doc_id", "digest", "token", partial_sums
    )
    n_copies = count("so_far")
    grouped = occurrences.join(rare_scores, "token", "left").groupBy("doc_id", "digest")
    totals = grouped.agg(
        n_copies.alias("copies"),
        F.max("so_far.n_tokens").alias("n_tokens"),
        *(
            (F.sum(coalesce(f"so_far.{name}", name)) / n_copies).alias(name)
            for name in _MEASURES
        ),
    )
    return totals.withColumn("copy", explode(sequence(lit(1), "copies")))
