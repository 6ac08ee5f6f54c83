import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm.packing import fill_windows, pack_documents, build_padded_sequences
from cardwatch.llm.slack import Piece, closest_subset_sum
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    EDGE_CASE_ROWS,
    VERY_LONG_ROW,
    create_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, rows_of


def brute_best_total(counts: Counter, capacity: int) -> int:
    choices = product(
        *(range(0, (n + 1) * length, length) for length, n in counts.items())
    )
    return max(total for total in map(sum, choices) if total <= capacity)


def pack_window_lengths(lengths, capacity, max_padding, pool_tokens=10**6):
    pieces = [
        Piece(i, 0, length, bytes(4 * length), length)
        for i, length in enumerate(lengths)
    ]
    windows = fill_windows(pieces, capacity, max_padding, pool_tokens)
    return [[piece.length for piece in window] for window in windows]


def test_closest_subset_sum_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        counts = Counter(rng.choices(range(1, 14), k=9))
        capacity = rng.randint(1, 60)
        subset = closest_subset_sum(counts.items(), capacity)
        assert subset <= counts and sum(subset.elements()) == brute_best_total(
            counts, capacity
        )


def test_each_window_minimizes_slack_over_remaining_pieces():
    rng = random.Random(1)
    for _ in range(100):
        lengths = rng.choices(range(5, 50), k=10)
        remaining = Counter(lengths)
        for window in pack_window_lengths(lengths, capacity=50, max_padding=50):
            assert sum(window) == brute_best_total(remaining, 50)
            remaining -= Counter(window)
        assert not remaining


@pytest.mark.parametrize("pool_tokens", [1, 5_000, 10**6])
def test_splits_equal_length_pieces_to_respect_max_padding(pool_tokens):
    totals = list(map(sum, pack_window_lengths([1100] * 200, 2048, 8, pool_tokens)))
    assert sum(totals) == 1100 * 200
    assert all(2040 <= total <= 2048 for total in totals[:-1])


def test_packs_every_token_exactly_once_without_gaps(spark):
    rows = [*EDGE_CASE_ROWS, VERY_LONG_ROW, (13, "a <|endoftext|> b")]
    rows += [(100 + i, generate_text(i, i * 7 % 900)) for i in range(200)]
    packed = pack_documents(create_documents_df(spark, rows), BYTE_TOKENIZER, end_id=1)
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for piece in sorted(rows_of(packed), key=lambda piece: piece["offset"]):
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        doc_key = piece["doc_id"], piece["doc_tokens"]
        actual.update(
            (*doc_key, *indexed_token)
            for indexed_token in enumerate(ids, piece["start"])
        )
        assert (piece["offset"], piece["length"]) == (
            sequence_lengths[piece["sequence_id"]],
            len(ids),
        )
        sequence_lengths[piece["sequence_id"]] += len(ids)
    assert actual == expected
    assert (
        max(sequence_lengths.values()) == 2048
        and sum(total < 2040 for total in sequence_lengths.values()) <= 3
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = create_documents_df(
        spark, [(i, generate_text(i, 5 + i % 30)) for i in range(60)]
    ).coalesce(1)
    first, second = (
        pack_documents(docs.orderBy(sort_key).limit(60), BYTE_TOKENIZER, 1, capacity=64)
        for sort_key in ("doc_id", "text")
    )
    assert_same_rows(first, rows_of(second))


def test_sequences_are_assembled_and_padded(spark):
    docs = create_documents_df(spark, [(1, "a b c"), (2, None)]).coalesce(1)
    pieces = pack_documents(docs, BYTE_TOKENIZER, end_id=1, capacity=8)
    (sequence,) = rows_of(build_padded_sequences(pieces, pad_id=9, capacity=8))
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == [
        1,
        64,
        275,
        269,
        1,
        9,
        9,
        9,
    ]
    assert sequence["lengths"] == [1, 4]


def test_handles_empty_input(spark):
    assert (
        rows_of(pack_documents(create_documents_df(spark, []), BYTE_TOKENIZER, 1)) == []
    )
