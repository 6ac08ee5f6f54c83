import re

import pytest
from pyspark.sql.functions import col, lit, size

from cardwatch.llm import sketches
from cardwatch.llm.sketches import (
    containment,
    fingerprint,
    merge_fingerprints,
    jaccard_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_ROW,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.support.compare import rows_of


def pair_columns() -> list:
    return [col("one"), col("other")]


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def create_pairs_df(spark, text_pairs: list[tuple], scale: int):
    documents_df = create_documents_df(
        spark, [(i, *pair) for i, pair in enumerate(text_pairs)], "second"
    )
    sketch_cols = fingerprint("text", scale).alias("one"), fingerprint(
        "second", scale
    ).alias("other")
    return documents_df.select("doc_id", *sketch_cols).orderBy("doc_id")


def test_containment_and_jaccard_are_exact_at_scale_one(spark):
    text_pairs = [
        (a, b)
        for _, a in EDGE_CASE_ROWS
        for b in (a, generate_text(9, 25) + " " + generate_text(1, 30), "ONE ")
    ]
    result_df = create_pairs_df(spark, text_pairs, 1).select(
        containment(*pair_columns()), jaccard_similarity(*pair_columns())
    )
    for pair, metrics in zip(text_pairs, result_df.collect(), strict=True):
        a, b = map(shingles, pair)
        expected_containment = len(a & b) / len(a) if a else float(not b)
        assert metrics == pytest.approx(
            (expected_containment, len(a & b) / len(a | b) if a | b else 1.0)
        )


def test_containment_detects_excerpt_of_very_long_text(spark):
    long_text = VERY_LONG_ROW[1]
    excerpt = " ".join(long_text.split()[-1500:])
    text_pairs = [
        (excerpt, long_text),
        (excerpt + " " + generate_text(1, 1500), long_text),
        (generate_text(2, 1500), long_text),
    ]
    result_df = create_pairs_df(spark, text_pairs, 8).select(
        containment(*pair_columns()), size("other.hashes")
    )
    containments, sketch_sizes = zip(*result_df.collect())
    assert containments == (
        1.0,
        pytest.approx(0.5, abs=0.08),
        pytest.approx(0.0, abs=0.01),
    )
    assert sketch_sizes[0] == pytest.approx(450_000 / 8, rel=0.02)


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    documents_df = create_documents_df(spark, [(1, generate_text(1, 800))])
    all_hashes, sampled_hashes = documents_df.select(
        fingerprint("text", 1).hashes, fingerprint("text", 8).hashes
    ).first()
    assert sampled_hashes == [value for value in all_hashes if value < 2**60]


def test_empty_sketches_match_only_if_normalized_texts_are_equal(spark):
    pairs_df = create_pairs_df(
        spark, [("a b", "A  b"), ("a b", "a c"), (None, " ")], 10**9
    )
    assert [
        row[0] for row in pairs_df.select(jaccard_similarity(*pair_columns())).collect()
    ] == [1.0, 0.0, 1.0]


def test_merged_partial_sketches_equal_full_text_sketch(spark):
    words = generate_text(3, 600).split()
    halves = " ".join(words[:304]), " ".join(words[300:])
    full_text_hashes = fingerprint(lit(" ".join(words))).hashes
    merged, expected = (
        create_pairs_df(spark, [halves], 8)
        .select(merge_fingerprints(*pair_columns()).hashes, full_text_hashes)
        .first()
    )
    fingerprints_df = sketches.fingerprint_documents(
        create_documents_df(spark, [(None, half) for half in halves])
    )
    merged_by_key = sorted(
        row["hash"]
        for row in rows_of(
            sketches.merge_fingerprints_by_key(fingerprints_df, "doc_id")
        )
    )
    assert merged == merged_by_key == expected


def test_fingerprint_serialization_round_trips_without_python_udfs(spark):
    fingerprints_df = sketches.fingerprint_documents(
        create_documents_df(spark, EDGE_CASE_ROWS)
    )
    round_trip_df = fingerprints_df.withColumn(
        "again",
        sketches.parse_fingerprint(sketches.serialize_fingerprint(col("fingerprint"))),
    )
    rows = rows_of(round_trip_df)
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row["again"] == row["fingerprint"] for row in rows
    )
    assert not re.search("Python|InArrow|Pandas", get_executed_plan(round_trip_df))
    assert rows_of(sketches.fingerprint_documents(create_documents_df(spark, []))) == []
