"""Find maximal-scoring token segments and estimate their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cardwatch.llm.batches import lengths_to_offsets

# Scores are summed in fixed point at this resolution so that ties do not depend on earlier texts.
_SCORE_RESOLUTION = 2.0**-20


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, global token range [start, stop) and score."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    score: np.ndarray


def maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Find all maximal-scoring segments in each text, given token scores delimited by `offsets`.

    These are a text's highest-scoring segment and, recursively, the highest-scoring segments to its
    left and right, as long as their sum is positive. Ties go to the shortest segment.
    """
    prefix_sums = lengths_to_offsets(
        np.round(scores / _SCORE_RESOLUTION).astype(np.int64)
    )
    positive_idx = np.flatnonzero(np.diff(prefix_sums) > 0)
    steps = list(
        zip(
            positive_idx.tolist(),
            prefix_sums[positive_idx].tolist(),
            prefix_sums[positive_idx + 1].tolist(),
        )
    )
    bounds = np.searchsorted(positive_idx, offsets)
    segments = [
        (row, start, stop)
        for row in np.flatnonzero(np.diff(bounds)).tolist()
        for start, stop in _scan(steps[bounds[row] : bounds[row + 1]])
    ]
    row, start, stop = np.array(segments, np.int64).reshape(-1, 3).T
    return Segments(
        row, start, stop, (prefix_sums[stop] - prefix_sums[start]) * _SCORE_RESOLUTION
    )


def _scan(steps: Iterable[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Run the linear-time Ruzzo-Tompa (1999) algorithm over one text's positive-scoring tokens.

    Each step is (token position, prefix sum before, prefix sum after). Each segment stores a back
    pointer to the nearest earlier one that starts at a lower sum, which keeps the scan linear.
    """
    spans = []
    start_sums = []
    end_sums = []
    back_pointers = []
    for position, start_sum, end_sum in steps:
        start, prev_idx = position, len(spans) - 1
        while True:
            while prev_idx >= 0 and start_sums[prev_idx] >= start_sum:
                prev_idx = back_pointers[prev_idx]
            if prev_idx < 0 or end_sums[prev_idx] >= end_sum:
                break
            merge_idx = prev_idx
            start = spans[merge_idx][0]
            start_sum = start_sums[merge_idx]
            prev_idx = back_pointers[merge_idx]
            del (
                spans[merge_idx:],
                start_sums[merge_idx:],
                end_sums[merge_idx:],
                back_pointers[merge_idx:],
            )
        spans.append((start, position + 1))
        start_sums.append(start_sum)
        end_sums.append(end_sum)
        back_pointers.append(prev_idx)
    return spans


@dataclass(frozen=True)
class ExtremeValues:
    """Null distribution of segment scores in clean text.

    Segments scoring at least s occur at a rate of `exp(log_rate - decay * s)` per token, so a
    text's maximum segment score follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_tokens: int) -> "ExtremeValues":
        """Fit to the segment scores of `n_tokens` clean tokens using peaks over threshold.

        The model only holds in the tail, so only the top sqrt(n) of the n scores are used. One
        pseudo-observation with an excess of 1 stabilises the fit on small samples.
        """
        *top_scores, threshold = np.sort(np.append(scores, 0.0))[::-1][
            : math.isqrt(len(scores)) + 1
        ]
        decay = (len(top_scores) + 1) / (
            sum(top_scores) - len(top_scores) * threshold + 1
        )
        return cls(
            math.log((len(top_scores) + 1) / (n_tokens + 1)) + decay * threshold, decay
        )

    def surprise(self, scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return -log P(max segment score >= score) for a clean text of `n_tokens` tokens."""
        log_expected = self.log_rate + np.log(n_tokens) - self.decay * scores
        clipped = np.clip(log_expected, -30.0, 30.0)
        return np.maximum(clipped - log_expected, 0.0) - np.log(
            -np.expm1(-np.exp(clipped))
        )
