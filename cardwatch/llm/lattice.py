"""A unigram language model over subword pieces, marginalised over all segmentations of a word."""

import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cardwatch.llm.batches import flatten_bytes, offsets_to_parent_indices

# The end-of-text marker is its own token and piece. Words never contain whitespace.
END = "\n"

_WORD_START = "▁"


class _Lattice(NamedTuple):
    """Arcs between byte positions for a batch of words, with each word's first and last state."""

    word: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    last: np.ndarray


class PieceModel:
    """A vocabulary of byte-string pieces with normalised natural log-probabilities.

    Each word is prefixed with a space. Single bytes missing from `scores` get the minimum score
    (byte fallback), so every word has a segmentation.
    """

    def __init__(self, scores: dict[bytes, float]):
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        self.pieces = list(scores)
        weights = np.array(list(scores.values()))
        self.log_probabilities = weights - np.logaddexp.reduce(weights)

        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges, self._children = np.array(
            [*sorted(children.items()), (1 << 62, 0)]
        ).T.copy()
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are already log-probabilities. BPE scores are integers that only rank the
        pieces, so they are converted to log-probabilities using Zipf's law.
        """
        sp = SentencePieceProcessor(model_file=path)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        ids = [
            i for i in range(len(sp)) if not any(check(i) for check in special_checks)
        ]
        scores = np.array([sp.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (sp.id_to_piece(i).replace(_WORD_START, " ").encode() for i in ids)
        return cls(dict(zip(pieces, scores.tolist())))

    def updated(self, counts: np.ndarray, prior_weight: float) -> "PieceModel":
        """Return a copy fitted to `counts` plus `prior_weight` pseudocounts from this model."""
        weights = counts + prior_weight * np.exp(self.log_probabilities)
        model = copy.copy(self)
        model.log_probabilities = np.log(weights / weights.sum())
        return model

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log-probability, marginalised over its segmentations."""
        lattice = self._lattice(words)
        return self._forward(lattice)[lattice.last]

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by `word_counts`."""
        lattice = self._lattice(words)
        word, source, target, piece, _, last = lattice
        weight = self.log_probabilities[piece]
        forward = self._forward(lattice)
        backward = _forward_log_weights(
            target, source, weight, last[word] - source, last, len(forward)
        )
        posterior = np.exp(
            forward[source] + weight + backward[target] - forward[last][word]
        )
        return np.bincount(piece, posterior * word_counts[word], len(self.pieces))

    def _forward(self, lattice: _Lattice) -> np.ndarray:
        word, source, target, piece, first, last = lattice
        weight = self.log_probabilities[piece]
        return _forward_log_weights(
            source, target, weight, target - first[word], first, last[-1] + 1
        )

    def _lattice(self, words: pa.Array) -> _Lattice:
        """Build the lattice with a vectorised trie traversal from every byte of every word."""
        words = words.cast(pa.string())
        prefixed = pc.binary_join_element_wise(" ", words, "")
        data, offsets = flatten_bytes(pc.if_else(pc.equal(words, END), words, prefixed))
        word_at = offsets_to_parent_indices(offsets)
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        length = 0
        arcs = []
        while len(start):
            edge = node << 8 | data[start + length]
            edge_index = np.searchsorted(self._edges, edge)
            found = self._edges[edge_index] == edge
            start = start[found]
            node = self._children[edge_index[found]]
            length = length + 1
            is_piece = self._piece_at[node] >= 0
            arcs.append(
                (
                    start[is_piece],
                    start[is_piece] + length,
                    self._piece_at[node[is_piece]],
                )
            )
            has_next_byte = start + length < offsets[word_at[start] + 1]
            start = start[has_next_byte]
            node = node[has_next_byte]
        start, stop, piece = map(np.concatenate, zip(*arcs))
        # A word of n bytes has n + 1 states.
        word = word_at[start]
        shift = np.arange(len(words))
        return _Lattice(
            word,
            start + word,
            stop + word,
            piece,
            offsets[:-1] + shift,
            offsets[1:] + shift,
        )


def _forward_log_weights(
    source: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    depth: np.ndarray,
    initial_states: np.ndarray,
    n_states: int,
) -> np.ndarray:
    """Return the log of the total weight of all paths from an initial state to each state.

    `depth` is the distance from the initial state to an arc's target. Each step processes one
    depth level across all words.
    """
    order = np.argsort(depth * n_states + target)
    source = source[order]
    target = target[order]
    weight = weight[order]
    depth = depth[order]
    state_starts = np.flatnonzero(np.diff(target, prepend=-1, append=-1))
    level_starts = np.flatnonzero(
        np.diff(depth[state_starts[:-1]], prepend=-1, append=-1)
    ).tolist()
    log_totals = np.full(n_states, -np.inf)
    log_totals[initial_states] = 0.0
    for low, high in zip(level_starts, level_starts[1:]):
        starts = state_starts[low:high]
        arcs = slice(starts[0], state_starts[high])
        path_weights = log_totals[source[arcs]] + weight[arcs]
        log_totals[target[starts]] = np.logaddexp.reduceat(
            path_weights, starts - starts[0]
        )
    return log_totals
