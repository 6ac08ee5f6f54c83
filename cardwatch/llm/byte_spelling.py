"""Mapping between bytes and the printable Unicode characters used in byte-level vocabularies."""

import numpy as np

# These bytes map to their own code points; the rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(256)) - set(_VISIBLE_BYTES))
_CHAR_TO_BYTE = np.array([*range(256), *_OTHER_BYTES])
_BYTE_TO_CHAR = np.arange(256, dtype="<u2")
_BYTE_TO_CHAR[_OTHER_BYTES] = 256 + np.arange(len(_OTHER_BYTES))


def token_to_bytes(token: str) -> np.ndarray:
    return _CHAR_TO_BYTE[np.frombuffer(token.encode("utf-16-le"), "<u2")]


def spelling_of(text: str) -> str:
    return (
        _BYTE_TO_CHAR[np.frombuffer(text.encode(), np.uint8)]
        .tobytes()
        .decode("utf-16-le")
    )
