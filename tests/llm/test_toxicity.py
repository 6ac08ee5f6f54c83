import random
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import toxicity
from cardwatch.llm.batches import lengths_to_offsets
from cardwatch.llm.segments import ExtremeValues, maximal_segments
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_ROW,
    create_documents_df,
    generate_text,
)
from tests.support.compare import rows_of

# Insults made up for the test.
INSULTS = ["blorg", "snarfle", "grumpish", "zonkhead", "flumph"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_toxic_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for position in rng.sample(range(n_words), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 80))
        for i in range(100, 400)
    ]
    labels = [(i, int(i % 5 == 0)) for i, _ in rows]
    # A heavily duplicated toxic document must not make its benign words score as toxic.
    rows += [
        (i, "harmless pleasant " + generate_toxic_text(1)) for i in range(1000, 1200)
    ]
    labels += [(i, 1) for i in range(1000, 1200)] + [
        (1, 0),
        (4, None),
        (None, 1),
        (77, 1),
    ]
    documents_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    return toxicity.train_toxicity_model(
        documents_df, spark.createDataFrame(labels + labels[:9], LABELS_SCHEMA)
    )


def brute_segments(scores: list[int], start: int, stop: int) -> list[tuple[int, int]]:
    spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    max_sum, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if max_sum <= 0:
        return []
    return [*brute_segments(scores, start, a), (a, b), *brute_segments(scores, b, stop)]


def test_maximal_segments_match_brute_force():
    rng = random.Random(0)
    offsets = lengths_to_offsets(np.array([rng.randint(0, 25) for _ in range(400)]))
    scores = [rng.randint(-4, 4) for _ in range(offsets[-1])]
    expected = [
        (row, a, b, sum(scores[a:b]))
        for row, bounds in enumerate(zip(offsets, offsets[1:]))
        for a, b in brute_segments(scores, *bounds)
    ]
    assert list(zip(*maximal_segments(np.array(scores, float), offsets))) == expected


def test_extreme_value_fit_predicts_exceedance_probability():
    scores = np.random.default_rng(0).exponential(0.5, (20_000, 10))
    distribution = ExtremeValues.fit(scores.ravel(), n_tokens=20_000 * 300)
    predicted = np.exp(
        -distribution.surprise(np.array([2.0, 1e6]), np.array([300, 300]))
    )
    assert predicted == pytest.approx([(scores.max(axis=1) >= 2).mean(), 0.0], rel=0.08)


def test_drops_unseen_toxic_documents_and_keeps_clean_ones(spark, model):
    rows = [
        (i, generate_toxic_text(i) if i % 2 else generate_text(i, 80))
        for i in range(2000, 2100)
    ]
    documents_df = create_documents_df(
        spark, [*rows, (0, "harmless pleasant " * 5), (2, None)]
    )
    filtered_df = toxicity.drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert {row["doc_id"] for row in rows_of(filtered_df)} == {
        0,
        2,
        *range(2000, 2100, 2),
    }


def test_finds_all_toxic_passages_in_very_long_text(spark, model):
    text = f"Blorg, snarfle—FLUMPH blorg! {VERY_LONG_ROW[1]} zonkhead ka grumpish blorg flumph"
    (row,) = rows_of(
        toxicity.score_toxicity(create_documents_df(spark, [(1, text)]), model)
    )
    assert row["score"] > 0.7
    assert [(p["first_token"], p["n_tokens"], p["words"]) for p in row["passages"]] == [
        (0, 4, "blorg snarfle flumph blorg"),
        (450_004, 5, "zonkhead ka grumpish blorg flumph"),
    ]


def test_each_edge_case_row_gets_one_low_score(spark, model):
    rows = [*EDGE_CASE_ROWS, VERY_LONG_ROW]
    scored = rows_of(toxicity.score_toxicity(create_documents_df(spark, rows), model))
    assert Counter(row["doc_id"] for row in scored) == Counter(row[0] for row in rows)
    assert all(0 < row["score"] < 0.2 for row in scored)


def test_handles_empty_training_data_and_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    empty_model = toxicity.train_toxicity_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    scored = rows_of(
        toxicity.score_toxicity(create_documents_df(spark, [(1, "blorg")]), empty_model)
    )
    assert scored == [{"doc_id": 1, "score": 0.5, "passages": []}]
    assert rows_of(toxicity.score_toxicity(empty_df, empty_model)) == []
