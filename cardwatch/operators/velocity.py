"""Per-card velocity features as of each payment's event time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    posexplode,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from cardwatch.functions.numbers import floor_div
from cardwatch.functions.times import DAY, SECOND
from cardwatch.operators import running
from cardwatch.operators.timelines import Timelines

# Event kinds and their offsets from the payment time. Timestamp ties are broken in this order, so
# a window includes its lower bound but excludes the payment itself and others at the same time.
_LOOKS_BACK, _ENTERS, _LEAVES_5MIN, _LEAVES_24H = range(4)
_WINDOW_OFFSETS = (0, 0, 300 * SECOND, DAY)


def compute_velocity_features(payments: DataFrame) -> DataFrame:
    """Compute 5-minute and 24-hour counts, the 24-hour maximum, historical mean and idle time.

    A sliding window frame would be quadratic in a busy card's payment count. Instead, each payment
    emits window entry and exit events, which turns the counts into running sums. The last 24 hours
    consist of payments that entered since midnight or will exit before the next midnight, so their
    maximum is the greater of a forward and a backward running maximum.
    """
    event_times = array(*(unix_micros("ts") + offset for offset in _WINDOW_OFFSETS))
    events = payments.select(
        "seq", "card_id", "value", posexplode(event_times).alias("kind", "at")
    )
    events = events.withColumn("moment", struct("at", "kind", "seq"))

    kind = col("kind")
    value = col("value")
    day = floor_div(col("at"), DAY)
    is_entry = kind == _ENTERS
    is_spending = is_entry & (value >= 0)

    def count_in_window(exit_kind: int) -> running.RunningAggregate:
        return running.total(when(is_entry, 1).when(kind == exit_kind, -1))

    def get_nearest_day_max(
        condition: Column, day_sort_key: Column
    ) -> running.RunningAggregate:
        return running.maximum(
            when(condition, struct(day_sort_key.alias("nearness"), value))
        )

    forward_aggs = {
        "n_5min": count_in_window(_LEAVES_5MIN),
        "n_24h": count_in_window(_LEAVES_24H),
        "spent": running.total(when(is_spending, value)),
        "n_spent": running.total(is_spending.cast("int")),
        "last_at": running.maximum(when(is_entry, col("at"))),
        "entered": get_nearest_day_max(is_entry, day),
    }
    backward_aggs = {"leaving": get_nearest_day_max(kind == _LEAVES_24H, -day)}
    scanned = (
        Timelines.of(events, "card_id", "moment")
        .scan_backward(backward_aggs)
        .scan(forward_aggs)
        .rows
    )
    max_24h = greatest(
        when(col("entered.nearness") == day, col("entered.value")),
        when(col("leaving.nearness") == -day, col("leaving.value")),
    )
    return scanned.filter(kind == _LOOKS_BACK).select(
        "seq",
        "card_id",
        timestamp_micros("at").alias("ts"),
        zeroifnull("n_5min").alias("n_5min"),
        zeroifnull("n_24h").alias("n_24h"),
        max_24h.alias("max_24h"),
        try_divide("spent", "n_spent").alias("past_mean"),
        ((col("at") - col("last_at")) / SECOND).alias("idle_sec"),
    )
