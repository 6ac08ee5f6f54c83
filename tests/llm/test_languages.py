import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardwatch.llm import languages
from cardwatch.llm.bounded import balanced_sample, class_sizes
from cardwatch.llm.linear import Ftrl, SparseRows, fit_temperature, softmax
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_ROW,
    create_documents_df,
    generate_text,
)
from tests.support.compare import rows_of

# Synthetic languages that share some syllables.
SYLLABLES = {
    "aa": "ka ri to ne su ma lo pe vi da".split(),
    "bb": "sch ung ei to ne ber lich ä".split(),
    "cc": "ка ри то не ma".split(),
}


def make_labelled_rows(ids, n_words):
    langs = list(SYLLABLES)
    return [
        (i, generate_text(i, n_words, SYLLABLES[langs[i % 3]]), langs[i % 3])
        for i in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(range(100, 250), 30) + [
        (1, None, "aa"),
        (2, "42", "zz"),
        (3, "ka ri", None),
    ]
    return languages.train_language_model(
        create_documents_df(spark, rows + rows[:5], "lang")
    )


@pytest.mark.parametrize("characters_per_sort", [4, 1 << 20])
def test_counts_all_ngrams_per_text(monkeypatch, characters_per_sort):
    monkeypatch.setattr(languages, "_CHARACTERS_PER_SORT", characters_per_sort)
    texts = ["Abab, abc!", "", "12 --", "é", "x  y\nx y"]
    rows = languages.count_ngrams(pa.array(texts))
    for text, start, stop in zip(texts, rows.offsets, rows.offsets[1:]):
        words = re.findall(r"[^\W\d]+", text.lower())
        padded = f" {' '.join(words)} " if words else ""
        ngrams = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(rows.values[start:stop]) == sorted(ngrams.values())


def test_identifies_language_of_unseen_short_texts(spark, model):
    rows = make_labelled_rows(range(1000, 1090), 6)
    predicted = rows_of(
        languages.identify_languages(create_documents_df(spark, rows), model)
    )
    assert model.languages == list(SYLLABLES)
    assert {(row["doc_id"], row["lang_pred"]) for row in predicted} == {
        row[::2] for row in rows
    }


def test_edge_case_rows_get_one_prediction_each(spark, model):
    rows = [*EDGE_CASE_ROWS, VERY_LONG_ROW]
    predicted = rows_of(
        languages.identify_languages(create_documents_df(spark, rows), model)
    )
    assert Counter(row["doc_id"] for row in predicted) == Counter(
        row[0] for row in rows
    )
    undetermined = {
        row["doc_id"]: row["score"] for row in predicted if row["lang_pred"] == "und"
    }
    assert undetermined == {1: 0.0, 2: 0.0, 3: 0.0, 8: 0.0}
    assert all(0 <= row["score"] <= 1 for row in predicted)


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = create_documents_df(
        spark, [*make_labelled_rows(range(6), 20), (7, None), (8, "数据")]
    )
    filtered = languages.filter_by_language(
        docs, model, min_score=0.9, languages=["aa", "bb"]
    )
    assert filtered.columns == docs.columns
    assert sorted(row["doc_id"] for row in rows_of(filtered)) == [0, 1, 3, 4]


def test_predicts_undetermined_without_training_data(spark):
    empty_df = create_documents_df(spark, [], "lang")
    empty_model = languages.train_language_model(empty_df)
    predicted = rows_of(
        languages.identify_languages(
            create_documents_df(spark, [(1, "ka")]), empty_model
        )
    )
    assert predicted == [{"doc_id": 1, "lang_pred": "und", "score": 0.0}]
    assert rows_of(languages.filter_by_language(empty_df, empty_model)) == []


def test_balanced_sample_is_bounded_and_keeps_all_minority_class_rows(spark):
    docs = create_documents_df(
        spark, [(i, "x", "rare" if i < 5 else "common") for i in range(2000)], "lang"
    )
    sample = balanced_sample(docs, "lang", class_sizes(docs, "lang"), 100)
    sizes = Counter(row["lang"] for row in rows_of(sample))
    assert sizes["rare"] == 5 and 25 <= sizes["common"] <= 95


def test_l1_penalty_zeroes_uninformative_features():
    labels = np.arange(400) % 2
    features = np.stack([labels, 2 + np.arange(400) // 2 % 50], axis=1).ravel()
    rows = SparseRows(np.arange(0, 801, 2), features, np.ones(800))
    weights = Ftrl(l1=1.5).fit(rows, labels, np.arange(400), (52, 2))
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((5000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
