import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cardwatch.llm.lattice import END, PieceModel
from cardwatch.llm.likelihood import score_documents
from cardwatch.llm.spans import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_ROW,
    create_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, rows_of

SCORES = {
    b" ": -2.0,
    b"a": -1.0,
    b"b": -1.5,
    b" a": -2.5,
    b"ab": -2.0,
    b"aba": -3.0,
    b"ka": -9.0,
}
SMALL = PieceModel(SCORES | {"é".encode(): -4.0})
LOG_PROBABILITY = dict(zip(SMALL.pieces, SMALL.log_probabilities))
WORDS = ["a", "abab", "ababa", "béa", "zz"]


def enumerate_segmentations(data: bytes) -> list[list[bytes]]:
    prefixes = [
        data[:n] for n in range(1, len(data) + 1) if data[:n] in LOG_PROBABILITY
    ]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(data[len(prefix) :])
    ] or [[]]


def probability(pieces: list[bytes]) -> float:
    return math.exp(sum(map(LOG_PROBABILITY.get, pieces)))


def tokenize_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + [END]


@cache
def log10_of(token: str) -> float:
    return SMALL.log_likelihoods(pa.array([token]))[0] / math.log(10)


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        sum(map(probability, enumerate_segmentations(f" {word}".encode())))
        for word in WORDS
    ]
    assert SMALL.log_likelihoods(pa.array(WORDS)) == pytest.approx(np.log(expected))
    assert np.exp(SMALL.log_probabilities).sum() == pytest.approx(1.0)


def test_expected_counts_weight_segmentations_by_posterior():
    word_counts = np.arange(1, len(WORDS) + 1)
    expected = Counter()
    for word, weight in zip(WORDS, word_counts):
        segmentations = enumerate_segmentations(f" {word}".encode())
        for segmentation in segmentations:
            for piece in segmentation:
                expected[piece] += (
                    weight
                    * probability(segmentation)
                    / sum(map(probability, segmentations))
                )
    counts = SMALL.expected_counts(pa.array(WORDS), word_counts)
    assert counts == pytest.approx([expected[piece] for piece in SMALL.pieces])


@pytest.mark.parametrize("broadcast_bytes", [0, 3_000, 1 << 24])
def test_scores_match_brute_force_for_any_broadcast_size(spark, broadcast_bytes):
    rows = [*EDGE_CASE_ROWS, VERY_LONG_ROW]
    train_counts = Counter(
        token for i, text in rows if i and i % 2 for token in tokenize_words(text)
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in train_counts for token in tokens),
            "train_tokens": train_counts.total(),
            "base_score": math.fsum(
                math.log10((train_counts[token] + 0.1) / smoothed_total)
                for token in tokens
            ),
            "score": math.fsum(map(log10_of, tokens)),
        }
        for doc_id, tokens in ((doc_id, tokenize_words(text)) for doc_id, text in rows)
    ]
    docs = create_documents_df(spark, rows)
    is_odd = col("doc_id") % 2 != 0
    scores = score_documents(
        docs, is_odd, SMALL, refits=0, broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(scores, expected)


def test_refitting_favours_held_out_text_over_noise(spark):
    rows = [(i, generate_text(i, 100)) for i in range(1, 30)] + [
        (0, generate_text(0, 100, list("qxw#%")))
    ]
    piece_model = PieceModel.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))

    def compute_scores(refits):
        scored = score_documents(
            create_documents_df(spark, rows), col("doc_id") > 1, piece_model, refits
        )
        return {row["doc_id"]: row["score"] for row in rows_of(scored)}

    before = compute_scores(0)
    after = compute_scores(2)
    assert after[1] > before[1] and after[0] < before[0]


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = rows_of(
        score_documents(create_documents_df(spark, [(1, "ab")]), lit(False), SMALL)
    )
    assert (row["train_tokens"], row["base_score"]) == (0, 0.0)
    assert row["score"] == pytest.approx(log10_of("ab") + log10_of(END))
    assert (
        rows_of(score_documents(create_documents_df(spark, []), lit(True), SMALL)) == []
    )
