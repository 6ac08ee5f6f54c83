"""Batch encoding of many short spans into token ids with the `tokenizers` library.

On short spans, the library spends little time on merges. Most goes to per-text setup and to
tracking character offsets during pre-tokenization, neither of which is needed for the ids.
"""

import json
from itertools import batched, pairwise

import numpy as np
import regex
from tokenizers import Tokenizer

from cardwatch.llm.byte_spelling import spelling_of
from cardwatch.llm.spans import ID_TYPE, load_tokenizer

_SPANS_PER_TEXT = 64
# Never occurs inside a span, because spans are split between a letter and a line feed.
_SEPARATOR = "Q\n"
_WORD_GAP, _SPAN_GAP = "\x00", "\x01"

# Settings and word pattern of the standard byte-level pre-tokenizer.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# ASCII, Latin to Cyrillic, punctuation, kana and Han: old enough for regex engines to agree on.
_STABLE_CHAR_RANGES = r"\t\n\r -~¡-ԯ‐-‧、-ヿ一-龥"


class LibraryEncoder:
    """Encode spans in concatenated batches, returning each span's ids as packed `ID_TYPE` bytes.

    For a plain byte-level BPE, eligible spans take a fast path: they are pre-tokenized here and
    passed directly to the model, delimited by control bytes that no merge uses. All other spans
    fall back to the full tokenizer, delimited by an added token. Both paths produce the same ids.
    """

    def __init__(self, tokenizer_path: str):
        self._whole = load_tokenizer(tokenizer_path)
        config = json.loads(self._whole.to_str())
        self._model = (
            Tokenizer(self._whole.model) if _is_plain_byte_level(config) else None
        )
        added_patterns = (
            regex.escape(token["content"]) for token in config["added_tokens"]
        )
        self._unusual = regex.compile(
            "|".join([f"[^{_STABLE_CHAR_RANGES}]", *added_patterns])
        )
        self._whole.add_special_tokens([_SEPARATOR])

    def __call__(self, spans: list[str]) -> list[bytes]:
        encode = self._by_tokenizer if self._model is None else self._by_either
        return [
            ids for batch in batched(spans, _SPANS_PER_TEXT) for ids in encode(batch)
        ]

    def _by_either(self, spans: tuple[str, ...]) -> list[bytes]:
        if not self._unusual.search(" ".join(spans)):
            return self._by_model(spans)
        fallback_spans = tuple(filter(self._unusual.search, spans))
        ids_by_span = dict(zip(fallback_spans, self._by_tokenizer(fallback_spans)))
        fast_path_spans = tuple(span for span in spans if span not in ids_by_span)
        ids_by_span.update(zip(fast_path_spans, self._by_model(fast_path_spans)))
        return [ids_by_span[span] for span in spans]

    def _by_tokenizer(self, spans: tuple[str, ...]) -> list[bytes]:
        return _encode_and_split(self._whole, _SEPARATOR.join(spans), _SEPARATOR)

    def _by_model(self, spans: tuple[str, ...]) -> list[bytes]:
        text = _SPAN_GAP.join(map(_WORD_GAP.join, map(_WORD_PATTERN.findall, spans)))
        return _encode_and_split(
            self._model, *map(spelling_of, (text, _SPAN_GAP, _WORD_GAP))
        )


def _encode_and_split(
    tokenizer: Tokenizer, text: str, separator: str, skip_token: str | None = None
) -> list[bytes]:
    """Encode `text`, drop any `skip_token` ids and split the rest on the `separator` token."""
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    ids = np.array(encoding.ids, ID_TYPE)
    if skip_token is not None:
        ids = ids[ids != tokenizer.token_to_id(skip_token)]
    bounds = [
        -1,
        *np.flatnonzero(ids == tokenizer.token_to_id(separator)).tolist(),
        len(ids),
    ]
    data, item_size = ids.tobytes(), ID_TYPE.itemsize
    return [
        data[(left + 1) * item_size : right * item_size]
        for left, right in pairwise(bounds)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    delimiters = set(spelling_of(_WORD_GAP + _SPAN_GAP))
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and _BYTE_LEVEL.items() <= (config["pre_tokenizer"] or {}).items()
        and model["type"] == "BPE"
        and not any(model[option] for option in options)
        and {token for token in model["vocab"] if not delimiters.isdisjoint(token)}
        == delimiters
    )
