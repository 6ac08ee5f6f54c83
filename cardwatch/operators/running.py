"""Running aggregates over a key's preceding rows, for use with `Timelines.scan`.

Every aggregate is mergeable, so it can continue across the segments of a hot key and across
micro-batches. Null means that no rows have been aggregated yet.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lag,
    last,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

Merge = Callable[[Column, Column], Column]

_MIN_BIGINT = -(2**63)


@dataclass(frozen=True)
class RunningAggregate:
    """A mergeable running aggregate.

    `own` is the aggregate of the current row alone, `before` aggregates all preceding rows in a
    window, and `merge` combines the partial aggregates of an earlier and a later range of rows.
    """

    own: Column
    before: Callable[[WindowSpec], Column]
    merge: Merge

    def including_own(self, preceding_col: str) -> Column:
        """Merge the current row into the scanned aggregate in `preceding_col`."""
        return self.merge(col(preceding_col), self.own)


def count() -> RunningAggregate:
    """Count the preceding rows (0 for the first row)."""
    one = lit(1).cast("bigint")
    return RunningAggregate(
        one, lambda window: row_number().over(window) - one, _null_safe_add
    )


def total(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, lambda window: F.sum(value).over(_preceding_rows(window)), _null_safe_add
    )


def maximum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, lambda window: F.max(value).over(_preceding_rows(window)), greatest
    )


def first(value: Column) -> RunningAggregate:
    """Track the value from the key's first row. The value must not be null."""
    return RunningAggregate(
        value, lambda window: F.first(value).over(_preceding_rows(window)), coalesce
    )


def previous(*col_names: str) -> RunningAggregate:
    """Track the given columns of the previous row as a struct. The first must not be null."""

    def before(window: WindowSpec) -> Column:
        # Lagging the struct itself would send a second copy of its fields through the shuffle.
        fields = {name: lag(name).over(window) for name in col_names}
        row = struct(*(value.alias(name) for name, value in fields.items()))
        return when(fields[col_names[0]].isNotNull(), row)

    return RunningAggregate(struct(*col_names), before, _prefer_later)


def last_non_null(value: Column) -> RunningAggregate:
    """Track the most recent non-null value."""
    last_value = last(value, ignorenulls=True)
    return RunningAggregate(
        value, lambda window: last_value.over(_preceding_rows(window)), _prefer_later
    )


def last_n(value: Column, n: int) -> RunningAggregate:
    """Collect the values of the last `n` rows, oldest first. Values must not be null."""

    def before(window: WindowSpec) -> Column:
        return collect_list(value).over(window.rowsBetween(-n, -1))

    def merge(earlier: Column, later: Column) -> Column:
        n_excess = size(earlier) + size(later) - n
        merged = F.filter(concat(earlier, later), lambda _, index: index >= n_excess)
        return when(size(later) == n, later).otherwise(coalesce(merged, earlier, later))

    return RunningAggregate(array(value), before, merge)


def top_n(value: Column, n: int) -> RunningAggregate:
    """Collect the `n` largest integers so far in descending order, including duplicates."""

    def before(window: WindowSpec) -> Column:
        # A row's candidate for a rank is the smaller of its value and the value at the rank above,
        # so each rank can be computed as a single running maximum over those candidates.
        top_values, candidate = [], value
        for _ in range(n):
            top_values.append(
                coalesce(
                    F.max(candidate).over(_preceding_rows(window)), lit(_MIN_BIGINT)
                )
            )
            candidate = least(value, top_values[-1])
        return array_remove(array(*top_values), _MIN_BIGINT)

    def merge(earlier: Column, later: Column) -> Column:
        merged = F.slice(sort_array(concat(later, earlier), asc=False), 1, n)
        return coalesce(merged, earlier, later)

    return RunningAggregate(array(value), before, merge)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(earlier: Column, later: Column) -> Column:
    return coalesce(earlier + later, earlier, later)


def _prefer_later(earlier: Column, later: Column) -> Column:
    return coalesce(later, earlier)
