"""Byte-pair encoding (BPE) using forced-boundary splitting, and the corresponding decoding.

If two bytes are never adjacent within any vocabulary token, no merge can join them, so a token
boundary between them is guaranteed. Words are split at all such boundaries. Merges are applied once
to each distinct fragment, and the results are concatenated. Token ids match the `tokenizers`
library, whose normaliser and pre-tokenizer are used. Neither encoding nor decoding needs a shuffle.
"""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardwatch.llm.batches import (
    to_list_array,
    chunked_column,
    to_binary_array,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    broadcast_model,
)
from cardwatch.llm.byte_spelling import token_to_bytes
from cardwatch.llm.merges import MergeTable
from cardwatch.llm.spans import ID_TYPE, CachedSpanEncoder, load_tokenizer
from cardwatch.llm.texts import sanitize_text

# A symbol is a byte value, plus this offset if it ends a word and the vocabulary marks word ends.
_WORD_END = 256
# A task that both encodes and decodes runs two Python workers, so limit the memory each one uses.
_CHUNK_BYTES = 512 << 10


def encode_documents(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and the token `ids` of each text, without truncation or added special tokens.

    Special tokens that appear literally in the text are mapped to their ids. Null or empty text
    produces no ids. Each input row yields one output row, including duplicates and null `doc_id`s.
    """
    get_encoder = broadcast_model(BytePairEncoder(tokenizer_path))
    text = sanitize_text()
    ids = chunked_column(
        lambda texts: get_encoder().encode(texts), text, "ARRAY<INT>", _CHUNK_BYTES
    )
    return documents_df.select("doc_id", ids.alias("ids"))


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text`, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a null list decodes to an empty string. If the
    tokenizer file defines no decoder, the raw token strings are joined with spaces.
    """
    get_decoder = broadcast_model(BytePairDecoder(tokenizer_path))
    text = chunked_column(
        lambda ids: get_decoder().decode(ids), col("ids"), "STRING", _CHUNK_BYTES
    )
    return encoded_df.select("doc_id", "ids", text.alias("text"))


class BytePairEncoder:
    """Byte-level BPE encoder loaded from a tokenizer file."""

    def __init__(self, tokenizer_path: str):
        tokenizer = load_tokenizer(tokenizer_path)
        config = json.loads(tokenizer.to_str())
        _validate_byte_level_bpe(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word_end = _WORD_END if suffix else 0
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._id_of_symbol = np.full(_WORD_END + self._word_end, -1)
        self._inside_token = np.zeros((2 * _WORD_END, 2 * _WORD_END), bool)
        for token, token_id in vocabulary.items():
            base_token = token.removesuffix(suffix) or token
            symbols = token_to_bytes(base_token).tolist()
            symbols[-1] += self._word_end * (base_token != token)
            if len(symbols) == 1:
                self._id_of_symbol[symbols[0]] = token_id
            for pair in pairwise(symbols):
                self._inside_token[pair] = True
        if (self._id_of_symbol < 0).any():
            raise ValueError("the vocabulary lacks a token for some byte")
        merges = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b])
            for a, b in model["merges"]
        ]
        self._merges = MergeTable(np.array(merges, np.int64))
        self._memory = CachedSpanEncoder(self._encode_spans)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._memory.encode(texts)
        return to_list_array(offsets, ids.astype(np.int32))

    def fragments(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split byte-level words into (symbols, forced boundaries, per-word fragment offsets)."""
        symbols = token_to_bytes("".join(words))
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        symbols[word_offsets[1:] - 1] += self._word_end
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._inside_token[symbols[:-1], symbols[1:]]
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return symbols, boundaries, np.searchsorted(boundaries, word_offsets)

    def _encode_spans(self, spans: list[str]) -> list[bytes]:
        words = []
        added_positions = []
        added_ids = []
        span_ends = [(0, 0)]
        for span in spans:
            for part in self._added_pattern.split(span):
                if part in self._added:
                    added_positions.append(len(words))
                    added_ids.append(self._added[part])
                else:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    words += [
                        word
                        for word, _ in self._splitter.pre_tokenize_str(normalized)
                        if word
                    ]
            span_ends.append((len(words), len(added_ids)))
        ids, word_offsets = self._encode_words(words)
        ids = np.insert(ids, word_offsets[added_positions], added_ids)
        n_words, n_added = np.array(span_ends).T
        encoded = to_binary_array(ids, word_offsets[n_words] + n_added)
        return encoded.to_numpy(zero_copy_only=False).tolist()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        symbols, boundaries, word_fragment_offsets = self.fragments(words)
        fragments = to_binary_array(
            symbols.astype(np.uint16), boundaries
        ).dictionary_encode()
        data, offsets = flatten_bytes(fragments.dictionary)
        ids, offsets = self._merges.apply(
            self._id_of_symbol[data.view(np.uint16)], offsets // 2
        )
        data, offsets = flatten_bytes(
            to_binary_array(ids.astype(ID_TYPE), offsets).take(fragments.indices)
        )
        return data.view(ID_TYPE), offsets[word_fragment_offsets] // ID_TYPE.itemsize


class BytePairDecoder:
    """Byte-level BPE decoder loaded from a tokenizer file."""

    def __init__(self, tokenizer_path: str):
        tokenizer = load_tokenizer(tokenizer_path)
        decoder = json.loads(tokenizer.to_str())["decoder"]
        if decoder is not None and decoder["type"] != "ByteLevel":
            raise ValueError(f"the decoder {decoder['type']} is not supported")
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocabulary = tokenizer.get_vocab()
        tokens: list[bytes | None] = [None] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            is_literal = decoder is None or token_id in added_tokens
            tokens[token_id] = (
                token.encode() if is_literal else bytes(token_to_bytes(token).tolist())
            )
        self._tokens = pa.array([*tokens, None], pa.binary())
        self._separator = b" " if decoder is None else b""

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        null_idx = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > null_idx), null_idx, ids)
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            list_offsets(id_lists)
        ]
        texts = pc.binary_join(
            to_list_array(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("only byte-level BPE tokenizers are supported")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model[option]:
            raise ValueError(f"the BPE option {option} is not supported")
    if config["normalizer"] and any(token["normalized"] for token in added_tokens):
        raise ValueError(
            "added tokens that are matched after normalising are not supported"
        )
