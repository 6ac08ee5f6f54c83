"""Test the predefined queries on the sample tables against reference results and labels."""

import hashlib
import zlib
from statistics import mean

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm import queries
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    get_executed_plan,
    label_connected_components,
)
from tests.llm.test_simhash import brute_simhash, brute_close_pairs
from tests.support.compare import assert_same_rows, rows_of, read_table_rows


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = read_table_rows(sample_dir, "documents")
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


def held_out(result_df, texts, n_folds: int, fold: int) -> list[dict]:
    rows = rows_of(result_df)
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % n_folds == fold) for doc_id in texts
    ]
    assert sorted((row["doc_id"], row["held_out"]) for row in rows) == expected
    return [row for row in rows if row["held_out"]]


def test_embedding_duplicates(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = (
            conn.sql(queries.EMBEDDING_DUPLICATES_SQL).to_arrow_table().to_pylist()
        )
    assert_same_rows(queries.embedding_duplicates(spark, sample_dir), expected)


def test_packed_pieces(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    ids = {
        i: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for i, text in texts.items()
    }
    packed_df = queries.packed_pieces(spark, sample_dir)
    pieces = rows_of(packed_df)
    for p in pieces:
        assert p["ids_crc32"] == zlib.crc32(
            ids[p["doc_id"]][p["start"] :][: p["length"]]
        )
    n_tokens = sum(piece["length"] for piece in pieces)
    assert n_tokens == sum(map(len, ids.values()))
    assert n_tokens > 0.995 * 2048 * len({piece["sequence_id"] for piece in pieces})
    assert "Exchange" not in get_executed_plan(packed_df)


def test_document_licenses(spark, sample_dir, texts):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
    }
    markers |= {"MIT": "MIT License", "proprietary": "All rights reserved"}
    expected = [
        {
            "doc_id": i,
            "families": ",".join(name for name in markers if markers[name] in text),
        }
        for i, text in texts.items()
    ]
    licenses_df = queries.document_licenses(spark, sample_dir).filter(
        "license != 'unknown'"
    )
    assert_same_rows(licenses_df.select("doc_id", "families"), expected)


def test_document_likelihoods(spark, sample_dir, texts):
    rows = held_out(queries.document_likelihoods(spark, sample_dir), texts, 10, 0)
    n_tokens = sum(len(text.encode().split()) + 1 for text in texts.values())
    assert rows[0]["train_tokens"] + sum(row["n_tokens"] for row in rows) == n_tokens
    assert all(row["score"] < 0 and row["n_known"] <= row["n_tokens"] for row in rows)


def test_token_digests(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    expected = set()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.add(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(s.encode()).hexdigest() for s in digest_inputs),
            )
        )
    assert set(queries.token_digests(spark, sample_dir).collect()) == expected


def test_document_languages(spark, sample_dir, texts):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = held_out(queries.document_languages(spark, sample_dir), texts, 4, 2)
    accuracy = mean(row["lang_pred"] == labels[row["doc_id"]] for row in rows)
    assert accuracy > 0.97
    assert mean(row["score"] for row in rows) == pytest.approx(accuracy, abs=0.03)


def test_near_duplicate_groups(spark, sample_dir, texts):
    ids = list(texts)
    fingerprints = np.array([brute_simhash(text) for text in texts.values()])
    groups = label_connected_components(len(ids), brute_close_pairs(fingerprints))
    hex_fingerprints = [
        f"{value:016x}" for value in fingerprints.view(np.uint64).tolist()
    ]
    expected = list(zip(ids, hex_fingerprints, (ids[group] for group in groups)))
    assert (
        sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == expected
    )


def test_toxicity_scores(spark, sample_dir, texts):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = held_out(queries.toxicity_scores(spark, sample_dir), texts, 3, 1)
    clean, toxic = (
        [r for r in rows if labels.get(r["doc_id"]) == label] for label in (0, 1)
    )
    assert mean(row["predicted"] for row in clean) < 0.02
    assert mean(row["predicted"] for row in toxic) > 0.6
    somers_d = np.mean([np.sign(a["score"] - b["score"]) for a in toxic for b in clean])
    area_under_roc = (1 + somers_d) / 2
    assert area_under_roc > 0.85
