"""Point-in-time card history as of each payment's arrival."""

from enum import Flag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    nullifzero,
    struct,
    try_divide,
    unix_micros,
    when,
)

from cardwatch.functions import geo
from cardwatch.functions.numbers import finite_or_null
from cardwatch.functions.times import seconds_between
from cardwatch.operators import running
from cardwatch.operators.timelines import Timelines
from cardwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


class History(Flag):
    """Flags that select which history columns to add to a card's payments.

    - PREVIOUS: `previous`, the card's preceding payment in arrival order.
    - BLOCK: `block_values` of the tumbling count window that this payment completes, else null.
    - BASELINE: `window_values` and `window_mean` of the sliding count window that this payment
      completes, else null; and `baseline`, the latest mean of an earlier window, falling back to
      the profile's average.
    - WINDOW: all BASELINE columns, plus that window's `window_payments`.
    - TIMES: `times`, the card's latest timestamps in microseconds, descending, with this
      payment taken into account.
    - FIRST: `first_ts`, the timestamp of the card's first payment in arrival order.
    - LOOKUPS: used with BASELINE, for logged payments that carry their latest `profile` update.
      A window that completes while the baseline is null or zero uses the profile's average
      as of that time.
    """

    NONE = 0
    PREVIOUS = auto()
    BLOCK = auto()
    BASELINE = auto()
    WINDOW = auto()
    TIMES = auto()
    FIRST = auto()
    LOOKUPS = auto()


def memory_from_profiles(profiles: DataFrame) -> DataFrame:
    """Build initial card state from just each profile's average and last-used timestamp."""
    return profiles.select(
        "card_id",
        finite_or_null(col("avg_value")).alias("baseline"),
        array_compact(array(unix_micros("last_ts"))).alias("greatest_times"),
    )


def card_history(
    cards: Timelines,
    parts: History,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    memory: DataFrame | None = None,
) -> Timelines:
    """Add the selected history columns to each card's valid payments in a single shuffle."""
    if History.WINDOW in parts:
        parts |= History.BASELINE
    aggregates, derived = {}, {}
    block_size = limits.block_size
    window_size = limits.window_size
    position = col("n_earlier") + 1
    is_window_end = (position >= window_size) & (
        (position - window_size) % limits.window_step == 0
    )

    if parts & (History.BLOCK | History.BASELINE):
        lookback = (
            max(block_size, window_size) if History.BASELINE in parts else block_size
        )
        aggregates["n_earlier"] = running.count()
        aggregates["earlier_value"] = running.last_n(col("value"), lookback - 1)
    if History.PREVIOUS in parts:
        aggregates["previous"] = running.previous(
            "ts", "seq", "value", "latitude", "longitude"
        )
    if History.BLOCK in parts:
        derived["block_values"] = when(
            position % block_size == 0, _trailing_values("value", block_size)
        )
    if History.BASELINE in parts:
        derived["window_values"] = when(
            is_window_end, _trailing_values("value", window_size)
        )
    if History.WINDOW in parts:
        aggregates["earlier_seq"] = running.last_n(col("seq"), window_size - 1)
        aggregates["earlier_ts"] = running.last_n(col("ts"), window_size - 1)
        fields = (
            _trailing_values(name, window_size).alias(name)
            for name in ("seq", "ts", "value")
        )
        derived["window_payments"] = when(is_window_end, arrays_zip(*fields))
    if History.TIMES in parts:
        times = running.top_n(unix_micros("ts"), limits.times_per_card)
        aggregates["greatest_times"] = times
        derived["times"] = times.including_own("greatest_times")
    if History.FIRST in parts:
        aggregates["first_ts"] = running.first(col("ts"))

    cards = cards.scan(aggregates, memory).with_columns(**derived)
    if History.BASELINE in parts:
        cards = cards.with_columns(window_mean=_mean(_non_negative_window_values()))
        if History.LOOKUPS in parts:
            return _with_baseline(cards, memory)
        cards = cards.scan(
            {"baseline": running.last_non_null(col("window_mean"))}, memory
        )
    return cards


def seconds_since_previous() -> Column:
    """Return the seconds since the previous payment; negative for a late-arriving payment."""
    return seconds_between("previous.ts", "ts")


def km_from_previous() -> Column:
    return geo.distance_km(geo.geo_point(), col("previous"))


def compute_travel_legs(
    payments: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute distance, time and speed between a card's consecutive payments in arrival order."""
    cards = card_history(Timelines.of(payments, "card_id"), History.PREVIOUS)
    pairs = cards.rows.filter(col("previous").isNotNull())
    legs = pairs.select(
        "seq",
        "card_id",
        col("previous.seq").alias("previous_seq"),
        km_from_previous().alias("distance_km"),
        seconds_since_previous().alias("elapsed_sec"),
    )
    return legs.withColumns(
        {
            "speed_kmh": geo.speed_kmh(col("distance_km"), col("elapsed_sec")),
            "min_travel_sec": col("distance_km") / limits.travel_kmh * 3600,
        }
    )


def compute_rolling_baseline(
    payments: DataFrame, profiles: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each complete window per card, with its mean and the baseline it is compared to."""
    memory = memory_from_profiles(profiles)
    cards = card_history(
        Timelines.of(payments, "card_id"), History.BASELINE, limits, memory
    )
    window_no = (col("n_earlier") + 1 - limits.window_size) / limits.window_step
    return cards.rows.filter(col("window_values").isNotNull()).select(
        "card_id",
        window_no.cast("bigint").alias("window_no"),
        col("seq").alias("end_seq"),
        F.size(_non_negative_window_values()).alias("n_used"),
        "window_mean",
        "baseline",
    )


def _with_baseline(cards: Timelines, memory: DataFrame | None) -> Timelines:
    """Add `baseline`: the latest window mean or, if null or zero, the next non-zero average."""
    mean = when(isnotnull("window_mean"), struct("msg_seq", "n_earlier", "window_mean"))
    cards = cards.scan({"learned": running.last_non_null(mean)}, memory)
    last_window = col("learned")
    profile = col("profile")
    is_profile_newer = last_window.isNull() | (profile.msg_seq > last_window.msg_seq)
    average = when(is_profile_newer, profile.avg_value).otherwise(
        last_window.window_mean
    )
    last_window_pos = coalesce(last_window.n_earlier, lit(-1))
    negated_pos = (-col("n_earlier")).alias("earliness")
    lookup = struct(
        last_window_pos.alias("since"), negated_pos, average.alias("average")
    )
    nonzero_lookup = when(isnotnull("window_values") & (average != 0), lookup)
    cards = cards.scan({"found": running.maximum(nonzero_lookup)}, memory)
    cached_average = when(col("found.since") == last_window_pos, col("found.average"))
    return cards.with_columns(
        baseline=coalesce(nullifzero(last_window.window_mean), cached_average, average)
    )


def _trailing_values(name: str, size: int) -> Column:
    """Return a column's values for the card's last `size` payments, including the current one."""
    return F.slice(concat(f"earlier_{name}", array(name)), -size, size)


def _non_negative_window_values() -> Column:
    return F.filter("window_values", lambda value: value >= 0)


def _mean(values: Column) -> Column:
    """Compute the mean, summing in arrival order so it is independent of batches and segments."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, x: acc + x), F.size(values)
    )
