"""Minimum bin slack (MBS) packing: fill one context window at a time with minimal padding."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from cardwatch.llm.spans import ID_TYPE


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, stored as bytes, at token offset `start`."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, offset: int, length: int) -> "Piece":
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.start + offset, length, ids, self.doc_tokens)


def closest_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Given (length, count) pairs, choose the counts with the largest total within `capacity`.

    Uses bitset dynamic programming: bit t is set if the lengths seen so far can sum to t, so adding
    a length is a shift. Backtracking through the bitsets gives the counts; earlier lengths win ties.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        count = min(count, capacity // length)
        group_size = 1
        while count > 0:
            reachable |= (reachable << min(group_size, count) * length) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    while total:
        length, reachable = history.pop()
        while not reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


class PiecePool:
    """A buffer of pieces to be packed, each shorter than a window."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.tokens = 0
        self._by_length: dict[int, list[Piece]] = {}
        self._lengths: list[int] = []

    def add(self, piece: Piece) -> None:
        if piece.length not in self._by_length:
            insort(self._lengths, piece.length)
        self._by_length.setdefault(piece.length, []).append(piece)
        self.tokens += piece.length

    def exact_windows(self) -> Iterator[list[Piece]]:
        """Remove and yield exactly full windows until none remain, longest pieces first."""
        for longest in self._lengths[::-1]:
            while longest in self._by_length:
                first = self._take(longest)
                remaining = self.capacity - longest
                lengths = list(
                    closest_subset_sum(self._available(remaining), remaining).elements()
                )
                if sum(lengths) < remaining:
                    self.add(first)
                    break
                yield [first, *map(self._take, lengths)]

    def closest_window(self, max_padding: int) -> list[Piece]:
        """Pop the fullest window, splitting a piece to fill it if slack exceeds `max_padding`."""
        lengths = list(
            closest_subset_sum(self._available(self.capacity), self.capacity).elements()
        )
        window = [*map(self._take, lengths)]
        slack = self.capacity - sum(lengths)
        if slack > max_padding and self._lengths:
            piece = self._take(self._lengths[-1])
            window.append(piece.part(0, slack))
            self.add(piece.part(slack, piece.length - slack))
        return window

    def _available(self, max_length: int) -> Iterator[tuple[int, int]]:
        for index in reversed(range(bisect_right(self._lengths, max_length))):
            length = self._lengths[index]
            yield length, len(self._by_length[length])

    def _take(self, length: int) -> Piece:
        piece = self._by_length[length].pop()
        if not self._by_length[length]:
            del (
                self._by_length[length],
                self._lengths[bisect_left(self._lengths, length)],
            )
        self.tokens -= length
        return piece
