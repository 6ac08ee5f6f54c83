"""Apply a byte-pair encoding (BPE) merge table to batches of fragments."""

import heapq

import numpy as np

from cardwatch.llm.batches import lengths_to_offsets, offsets_to_parent_indices

_NO_MERGE = np.iinfo(np.int32).max
# Each vectorised pass applies one merge rank per fragment, which is quadratic for long fragments.
_MAX_VECTORISED_LENGTH = 64


class MergeTable:
    """BPE merge rules, given as (left id, right id, merged id) rows in priority order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.reshape(-1, 3).T.astype(np.int64)
        ranks = np.arange(len(left))
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        creation_rank[self._merged] = ranks
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")
        pair_keys = left << 32 | right
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE)
        self._rank_of = dict(zip(pair_keys.tolist(), ranks.tolist()))

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty fragments delimited by `offsets`, returning (ids, new offsets)."""
        symbols = symbols.astype(np.int64)
        fragment_ids = offsets_to_parent_indices(offsets)
        is_long = np.diff(offsets) > _MAX_VECTORISED_LENGTH
        is_short = ~is_long[fragment_ids]
        results = self._merge_in_passes(symbols[is_short], fragment_ids[is_short])
        for fragment in np.flatnonzero(is_long):
            ids = self._merge_by_queue(
                symbols[offsets[fragment] : offsets[fragment + 1]].tolist()
            )
            results.append((np.array(ids), np.full(len(ids), fragment)))
        ids, fragment_ids = map(np.concatenate, zip(*results))
        lengths = np.bincount(fragment_ids, minlength=len(offsets) - 1)
        return ids[np.argsort(fragment_ids, kind="stable")], lengths_to_offsets(lengths)

    def _merge_in_passes(
        self, ids: np.ndarray, fragment_ids: np.ndarray
    ) -> list[tuple]:
        """Merge all occurrences of each fragment's lowest-rank pair per pass, until none remain."""
        results = [(ids[:0], fragment_ids[:0])]
        ranks = self._ranks_at(np.arange(len(ids)), ids, fragment_ids)
        while len(ids):
            starts = np.flatnonzero(np.diff(fragment_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            is_active = min_ranks != _NO_MERGE
            results.append((ids[~is_active], fragment_ids[~is_active]))
            positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[positions] = self._merged[ranks[positions]]
            ranks[positions] = ranks[positions - 1] = -1
            is_active[positions + 1] = False
            ids = ids[is_active]
            fragment_ids = fragment_ids[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks_at(stale_positions, ids, fragment_ids)
        return results

    def _ranks_at(
        self, positions: np.ndarray, ids: np.ndarray, fragment_ids: np.ndarray
    ) -> np.ndarray:
        next_pos = np.minimum(positions + 1, len(ids) - 1)
        pair_keys = ids[positions] << 32 | ids[next_pos]
        indices = np.searchsorted(self._pairs, pair_keys)
        can_merge = (
            (self._pairs[indices] == pair_keys)
            & (next_pos > positions)
            & (fragment_ids[next_pos] == fragment_ids[positions])
        )
        return np.where(can_merge, self._ranks[indices], _NO_MERGE)

    def _merge_by_queue(self, ids: list[int | None]) -> list[int]:
        """Apply all merges in O(n log n) using a heap ordered by rank, then leftmost position."""
        end = len(ids)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] is None or next_pos[pos] == end:
                return None
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [token for token in ids if token is not None]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. "aaaa"), starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]
