from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardwatch.llm.library_encoder import LibraryEncoder
from cardwatch.llm.spans import CachedSpanEncoder
from tests.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    ".",
    ",",
    "'s",
    "'",
    "a",
    "Q",
    "the",
    "é",
    "ж",
    "語",
    "1",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "\x00",
    "\x01",
    "Ā",
    "ā",
    "\xa0",
    "\x1c",
    "😀",
    "ab" * 15,
    "zq" * 8,
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@cache
def encoders(path):
    """Return the reference tokenizer and an encoder with a cache so small nearly all spans collide."""
    return Tokenizer.from_file(path), CachedSpanEncoder(
        LibraryEncoder(path), slot_bits=3
    )


def assert_encoding_matches_library(path, texts):
    tokenizer, cached_encoder = encoders(path)
    ids, offsets = cached_encoder.encode(pa.array(texts))
    expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("path", [WORD_TOKENIZER, BYTE_TOKENIZER], ids=["w", "b"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_match_library_for_arbitrary_text(path, texts):
    assert_encoding_matches_library(path, texts)
    assert_encoding_matches_library(path, texts[::-1])


def test_tokenization_matches_library_for_code_points_through_cjk():
    texts = [f"a{c}s {c}{c}1{c}! \n{c}\n\n{c}'t" for c in map(chr, range(0xA000))]
    assert_encoding_matches_library(BYTE_TOKENIZER, texts)


def test_short_spans_are_cached_and_long_spans_are_reencoded():
    cache_misses = []
    cached_encoder = CachedSpanEncoder(
        lambda spans: cache_misses.extend(spans) or [bytes(4)] * len(spans)
    )
    for _ in range(2):
        cached_encoder.encode(pa.array(["one two two", "x" * 32]))
    assert cache_misses == ["one", " two", "x" * 32, "x" * 32]
