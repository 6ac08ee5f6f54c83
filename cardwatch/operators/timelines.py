"""Ordered per-key processing that stays parallel under data skew.

`Window.partitionBy("card_id")` would send every payment of a fleet card to a single task. Instead,
a hot key's rows are split into consecutive segments and the window runs per segment. Each segment's
last row provides its partial aggregate, and the merged aggregates of all preceding segments are
joined back, so the result equals that of one window over the whole key. Other keys keep a single
segment, and with no hot keys the plan is a plain window.

Streaming state from earlier micro-batches is treated as one more partial aggregate. It is passed
as `memory`, a table with one row per key and one column per aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    get,
    inline,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from cardwatch.functions.planning import pushdown_barrier
from cardwatch.operators import skew
from cardwatch.operators.running import Merge, RunningAggregate
from cardwatch.operators.skew import CUT_POINTS
from cardwatch.sources.folders import checkpointed, get_shared_folder

SEGMENT = "_segment"
N_SEGMENTS = "_n_segments"

_ENDS_SEGMENT = "_ends_segment"
_STARTS_SEGMENT = "_starts_segment"


@dataclass(frozen=True)
class Timelines:
    """Rows grouped by `key`, ordered by the `order` column and split into segments."""

    rows: DataFrame
    key: str
    order: str
    cuts: DataFrame | None = None
    summaries: Mapping[str, RunningAggregate] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        order: str = "seq",
        min_segment_rows: int | None = None,
    ) -> Timelines:
        """Build timelines, sampling the rows to detect hot keys and split them into segments.

        `key` must be a non-null integer. `order` must be unique within a key and may be a struct.
        """
        return cls.by_each(rows, [key], order, min_segment_rows)[key]

    @classmethod
    def by_each(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: str,
        min_segment_rows: int | None = None,
    ) -> dict[str, Timelines]:
        """Build timelines over the same rows for each key column, using a single sample."""
        spark = rows.sparkSession
        # Only hot keys need the shared folder, but fail fast rather than when one first appears.
        get_shared_folder(spark)
        cut_points = skew.compute_cut_points(
            rows, keys, order, min_segment_rows or skew.get_min_segment_rows(spark)
        )
        return {key: cls(rows, key, order)._cut_at(cut_points[key]) for key in keys}

    @property
    def segment_key(self) -> list[str]:
        """The columns that identify a segment.

        Includes `N_SEGMENTS` so a filter for split keys is pushed down through windows to the scan.
        """
        return [self.key, N_SEGMENTS, SEGMENT]

    def with_columns(self, **columns: Column) -> Timelines:
        return replace(self, rows=self.rows.withColumns(columns))

    def scan(
        self,
        aggregates: Mapping[str, RunningAggregate],
        memory: DataFrame | None = None,
    ) -> Timelines:
        """Add one column per aggregate, computed over the key's rows before the current row.

        An aggregate with a matching column in `memory` resumes from the stored value.
        """
        state_cols = [
            name for name in aggregates if memory is not None and name in memory.columns
        ]
        start_states = (
            self.at_first_segment(memory.select(self.key, *state_cols))
            if state_cols
            else None
        )
        rows = self._scan(aggregates, start_states, backward=False)
        is_last = self.is_last()
        # State only needs the aggregates on each key's last row, so only these copies have to be
        # passed downstream.
        last_row_cols = {
            _segment_end_column_name(name): when(is_last, col(name))
            for name in aggregates
        }
        rows = rows.withColumns(last_row_cols)
        return replace(self, rows=rows, summaries={**self.summaries, **aggregates})

    def scan_backward(self, aggregates: Mapping[str, RunningAggregate]) -> Timelines:
        """Add one column per aggregate, computed over the key's rows after the current row."""
        return replace(self, rows=self._scan(aggregates, None, backward=True))

    def is_last(self) -> Column:
        """Check whether the row is the last for its key. Only valid after `scan`."""
        return col(_ENDS_SEGMENT) & (col(SEGMENT) == col(N_SEGMENTS) - 1)

    def memory_columns(self) -> list[Column]:
        """Return the scanned aggregates including the current row. Valid on a key's last row."""
        return [
            aggregate.including_own(_segment_end_column_name(name)).alias(name)
            for name, aggregate in self.summaries.items()
        ]

    def memory(self) -> DataFrame:
        """Return the per-key state table from which a scan of later rows can resume."""
        return self.rows.filter(self.is_last()).select(self.key, *self.memory_columns())

    def at_first_segment(self, df: DataFrame) -> DataFrame:
        """Assign each row of `df` to the first segment of its key."""
        return self._with_cuts(df).drop(CUT_POINTS).withColumn(SEGMENT, lit(0))

    def accumulate(
        self,
        partial_aggs: DataFrame,
        merge_fns: Mapping[str, Merge],
        backward: bool = False,
    ) -> DataFrame:
        """Merge each segment's partial aggregates with those of all preceding segments."""

        def append_merged(acc: Column, segment: Column) -> Column:
            previous = element_at(acc, -1)
            merged = [
                merge_fns[name](previous[name], segment[name]).alias(name)
                for name in merge_fns
            ]
            return concat(acc, array(struct(segment[SEGMENT].alias(SEGMENT), *merged)))

        sorted_segments = sort_array(
            collect_list(struct(SEGMENT, *merge_fns)), asc=not backward
        )
        first = F.slice("segments", 1, 1)
        rest = F.slice("segments", 2, size("segments"))
        segments_by_key = partial_aggs.groupBy(self.key, N_SEGMENTS).agg(
            sorted_segments.alias("segments")
        )
        return segments_by_key.select(
            self.key, N_SEGMENTS, inline(F.aggregate(rest, first, append_merged))
        )

    def _scan(
        self,
        aggregates: Mapping[str, RunningAggregate],
        start_states: DataFrame | None,
        backward: bool,
    ) -> DataFrame:
        """Compute the window aggregates per segment, then merge in each segment's start state."""
        end_flag_col = _STARTS_SEGMENT if backward else _ENDS_SEGMENT
        order = desc(self.order) if backward else asc(self.order)
        window = Window.partitionBy(*self.segment_key).orderBy(order)
        columns = {
            name: aggregate.before(window) for name, aggregate in aggregates.items()
        }
        rows = self.rows.withColumns(
            columns | {end_flag_col: lead(self.key).over(window).isNull()}
        )
        if self.cuts is not None:
            end_rows = rows.filter((col(N_SEGMENTS) > 1) & col(end_flag_col))
            start_states = self._segment_starts(
                end_rows, aggregates, start_states, backward
            )
        if start_states is None:
            return rows

        state_aliases = {
            name: f"_inherited_{name}"
            for name in aggregates
            if name in start_states.columns
        }
        joined = rows.join(
            start_states.withColumnsRenamed(state_aliases), self.segment_key, "left"
        )
        merged = {
            name: aggregates[name].merge(col(state_col), col(name))
            for name, state_col in state_aliases.items()
        }
        return joined.withColumns(merged).drop(*state_aliases.values())

    def _segment_starts(
        self,
        end_rows: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        memory: DataFrame | None,
        backward: bool,
    ) -> DataFrame:
        """Compute each segment's start state from the last row of every hot-key segment."""
        partial_aggs = end_rows.select(
            self.key,
            N_SEGMENTS,
            (col(SEGMENT) + (-1 if backward else 1)).alias(SEGMENT),
            *(
                aggregate.including_own(name).alias(name)
                for name, aggregate in aggregates.items()
            ),
        )
        is_split = col(N_SEGMENTS) > 1
        if memory is not None:
            partial_aggs = partial_aggs.unionByName(
                memory.filter(is_split), allowMissingColumns=True
            )
        merge_fns = {name: aggregate.merge for name, aggregate in aggregates.items()}
        # One row per hot-key segment, bounded by `skew.MAX_SEGMENTS`. Checkpoint the result so
        # that subsequent scans do not recompute it.
        start_states = checkpointed(self.accumulate(partial_aggs, merge_fns, backward))
        if memory is None:
            return broadcast(start_states)
        return start_states.unionByName(
            memory.filter(~is_split), allowMissingColumns=True
        )

    def _cut_at(self, cut_points: pa.Table | None) -> Timelines:
        if not cut_points:
            return replace(self, rows=self.at_first_segment(self.rows))
        segmented = replace(
            self, cuts=self.rows.sparkSession.createDataFrame(cut_points)
        )
        return replace(
            segmented,
            rows=segmented._numbered(most_cuts=max(map(len, cut_points[CUT_POINTS]))),
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        if self.cuts is None:
            return df.withColumn(N_SEGMENTS, lit(1))
        joined = df.join(broadcast(self.cuts), self.key, "left")
        return joined.withColumn(
            N_SEGMENTS, coalesce(array_size(CUT_POINTS), lit(0)) + 1
        )

    def _numbered(self, most_cuts: int) -> DataFrame:
        """Assign each row a zero-based segment index by binary search over its key's cut points."""
        rows = self._with_cuts(self.rows).withColumn(SEGMENT, lit(0))
        for bit in reversed(range(most_cuts.bit_length())):
            candidate = col(SEGMENT) + 2**bit
            at_or_after_cut = get(CUT_POINTS, candidate - 1) <= col(self.order)
            rows = rows.withColumn(
                SEGMENT, when(at_or_after_cut, candidate).otherwise(col(SEGMENT))
            )
        # Block predicate pushdown, which would inline each search step at every use in the next.
        return rows.drop(CUT_POINTS).withColumn(SEGMENT, pushdown_barrier(col(SEGMENT)))


def _segment_end_column_name(aggregate_name: str) -> str:
    return f"_at_last_{aggregate_name}"
