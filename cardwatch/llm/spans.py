"""Cached tokenization that encodes each distinct word once instead of once per occurrence."""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from cardwatch.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

# Each cache slot has one cell for a span and one for its token ids: 96 MiB in total by default.
_SPAN_CELL, _IDS_CELL = 32, 64
_SLOT_DTYPE = np.dtype((np.void, _SPAN_CELL + _IDS_CELL))
_SLOT_BITS = 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_DELIMITERS = " \n,."
_PROBE_TEXT = "It's  a probe,\n\nwith café au lait... and 12.5 m, too. \n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, validating that it respects span boundaries."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = [_PROBE_TEXT, *split_spans(pa.array([_PROBE_TEXT]))[0].to_pylist()]
    text_ids, *span_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    if text_ids != [token for ids in span_ids for token in ids] or any(
        added.lstrip
        or added.rstrip
        or added.single_word
        or set(added.content) & set(_WORD_DELIMITERS)
        for added in tokenizer.get_added_tokens_decoder().values()
    ):
        raise ValueError(
            f"the tokens of {path} depend on what lies beyond the end of a word"
        )
    return tokenizer


def split_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at unambiguous word boundaries and return the spans and per-text offsets.

    A split occurs before a space, line feed, comma or full stop that follows an ASCII letter, and
    before a space that follows a comma, a full stop or a character from U+00C0 to U+07FF, none of
    which is whitespace.
    """
    data, offsets = flatten_bytes(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_delimiter = np.logical_or.reduce(
        [data == ord(delimiter) for delimiter in _WORD_DELIMITERS]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_delimiter[1:]
    is_space = data == ord(" ")
    is_boundary[1:-1] |= ((data[:-1] == ord(",")) | (data[:-1] == ord("."))) & is_space[
        1:
    ]
    is_boundary[2:-1] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF) & is_space[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class CachedSpanEncoder:
    """Encodes texts span by span, caching short spans in a fixed-size hash table.

    Each slot stores the full key of the latest span hashed to it, so collisions only cause misses.
    `encode_spans` must return each span's token ids as the bytes of an `ID_TYPE` array.
    """

    def __init__(
        self,
        encode_spans: Callable[[list[str]], list[bytes]],
        slot_bits: int = _SLOT_BITS,
    ):
        self._encode_spans = encode_spans
        self._slot_bits = slot_bits

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        spans, text_offsets = split_spans(texts)
        encoded = spans.dictionary_encode()
        data, offsets = flatten_bytes(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        return data.view(ID_TYPE), offsets[text_offsets] // ID_TYPE.itemsize

    @cached_property
    def _table(self) -> np.ndarray:
        return np.zeros(1 << self._slot_bits, _SLOT_DTYPE)

    def _look_up(self, spans: pa.Array) -> pa.Array:
        keys, key_fits = _pack_cells(spans, _SPAN_CELL)
        slots = self._slots(keys)
        entries = self._table[slots].view(np.uint8).reshape(-1, _SLOT_DTYPE.itemsize)
        key_matches = entries[:, :_SPAN_CELL].view(np.uint64) == keys.view(np.uint64)
        is_hit = key_fits & key_matches.all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        uncached_spans = spans.take(misses).to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._encode_spans(uncached_spans), pa.binary())
        ids, ids_fit = _pack_cells(encoded, _IDS_CELL)
        fits = key_fits[misses] & ids_fit
        self._table[slots[misses[fits]]] = (
            np.hstack([keys[misses], ids])[fits].view(_SLOT_DTYPE).ravel()
        )

        positions = np.empty(len(spans), np.int64)
        positions[np.concatenate([hits, misses])] = np.arange(len(spans))
        return pa.concat_arrays(
            [_unpack_cells(entries[hits, _SPAN_CELL:]), encoded]
        ).take(positions)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for block in keys.view(np.uint64).T:
            hashes = (hashes ^ hashes >> 32 ^ block) * _MULTIPLIER
        return (hashes >> 64 - self._slot_bits).astype(np.intp)


def _pack_cells(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return values as zero-padded byte rows ending in a length byte, and a mask of those that fit."""
    data, offsets = flatten_bytes(values)
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    cells = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    cells *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    cells[:, -1] = lengths
    return cells, lengths < width


def _unpack_cells(cells: np.ndarray) -> pa.Array:
    is_data = np.arange(cells.shape[1], dtype=np.uint8) < cells[:, -1:]
    return to_binary_array(cells[is_data], lengths_to_offsets(cells[:, -1]))
