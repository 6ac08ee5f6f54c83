from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cardwatch.llm import bpe
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    EDGE_CASE_ROWS,
    VERY_LONG_ROW,
    WORD_TOKENIZER,
    create_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, rows_of

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    ".",
    ",",
    "'s",
    "'",
    "a",
    "aa",
    "the",
    "É",
    "é",
    "́",
    " ",
    "1",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "</w>", "!", " ", "\x85"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)

parametrize_tokenizers = pytest.mark.parametrize(
    "path", [WORD_TOKENIZER, BYTE_TOKENIZER], ids=["w", "b"]
)


@cache
def coders(path):
    return (
        Tokenizer.from_file(path),
        bpe.BytePairEncoder(path),
        bpe.BytePairDecoder(path),
    )


@parametrize_tokenizers
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(path, texts):
    reference, encoder, decoder = coders(path)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


@parametrize_tokenizers
def test_edge_case_and_very_long_rows_match_reference_tokenizer(spark, path):
    reference = coders(path)[0]
    rows = [
        *EDGE_CASE_ROWS,
        VERY_LONG_ROW,
        (13, generate_text(13, 20_000).replace(" ", "")),
    ]
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            {"doc_id": doc_id, "ids": ids, "text": reference.decode(ids, False)}
        )
    encoded = bpe.encode_documents(create_documents_df(spark, rows), path)
    assert_same_rows(bpe.decode_documents(encoded, path), expected)


def test_splits_words_at_unmergeable_byte_pairs():
    reference, encoder, _ = coders(BYTE_TOKENIZER)
    assert not any("qz" in token for token in reference.get_vocab())
    _, fragment_offsets, word_offsets = encoder.fragments(["the", "aqza"])
    assert (fragment_offsets.tolist(), word_offsets.tolist()) == (
        [0, 3, 5, 7],
        [0, 1, 3],
    )


def test_decode_skips_invalid_ids_and_replaces_malformed_utf8(spark):
    rows = [(1, None), (2, [64, None, -5, 10**6, 65]), (3, [127])]
    encoded = spark.createDataFrame(rows, "doc_id BIGINT, ids ARRAY<INT>")
    decoded = rows_of(bpe.decode_documents(encoded, BYTE_TOKENIZER))
    assert [row["text"] for row in decoded] == ["", "ab", "�"]


def test_handles_empty_input(spark):
    encoded = bpe.encode_documents(create_documents_df(spark, []), WORD_TOKENIZER)
    assert rows_of(bpe.decode_documents(encoded, WORD_TOKENIZER)) == []


def test_rejects_tokenizer_that_crosses_word_boundaries(tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="beyond the end of a word"):
        bpe.BytePairEncoder(str(tmp_path / "prefixed.json"))
