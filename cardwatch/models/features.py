"""Point-in-time features, computed only from each payment and those that arrived before it.

Features never read labels and do not depend on batch boundaries, so there is no skew between
training and streaming inference.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    get,
    lit,
    rint,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from cardwatch.functions import geo
from cardwatch.functions.numbers import finite_or_null
from cardwatch.functions.times import seconds_between
from cardwatch.operators import running
from cardwatch.operators.detection import EMPTY_STATE, DetectorState
from cardwatch.operators.timelines import Timelines
from cardwatch.sources.folders import checkpointed
from cardwatch.thresholds import DEFAULT_THRESHOLDS

FEATURES = (
    "amount",
    "has_fractional_cents",
    "is_near_pin",
    "n_recent_near_pin",
    "ratio_to_recent",
    "ratio_to_profile",
    "unexplained_limit",
    "gap_sec",
    "recent_span_sec",
    "km",
    "km_from_second_last",
    "kmh",
    "is_other_card",
    "user_gap_sec",
    "user_km",
    "user_kmh",
)

_NUM_RECENT_VALUES = 9
_NUM_RECENT_TIMES = 3


def state_from_profiles(profiles: DataFrame) -> DetectorState:
    """Build each card's initial state from its stored average amount and last-used timestamp."""
    return DetectorState(
        cards=profiles.select(
            "card_id",
            col("avg_value").alias("profile_avg"),
            array_compact(array("last_ts")).alias("recent_times"),
        )
    )


def with_features(
    payments: DataFrame,
    memory: DetectorState = EMPTY_STATE,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> tuple[DataFrame, DetectorState]:
    """Return the payments with `FEATURES`, each finite or null, and the state for the next batch.

    `materialize` is applied to intermediate results that are read more than once.
    """
    last_use = running.previous("ts", "card_id", "latitude", "longitude")
    users = Timelines.of(payments, "user_id").scan({"last_use": last_use}, memory.users)
    by_user = materialize(
        users.rows.select(*payments.columns, "last_use", _final_state(users))
    )

    aggregates = {
        "previous": running.previous("ts", "available_limit"),
        "recent_places": running.last_n(geo.geo_point(), 2),
        "recent_times": running.last_n(col("ts"), _NUM_RECENT_TIMES),
        "recent_values": running.last_n(col("value"), _NUM_RECENT_VALUES),
        "profile_avg": running.last_non_null(lit(None).cast("double")),
    }
    cards = Timelines.of(by_user.drop("memory"), "card_id").scan(
        aggregates, memory.cards
    )
    expressions = _feature_expressions()
    features = [
        finite_or_null(expressions[name].cast("double")).alias(name)
        for name in FEATURES
    ]
    by_card = materialize(
        cards.rows.select(*payments.columns, *features, _final_state(cards))
    )
    return by_card.drop("memory"), DetectorState(
        _memory(by_card, "card_id"), _memory(by_user, "user_id")
    )


def _feature_expressions() -> dict[str, Column]:
    value = col("value")
    median = get(sort_array("recent_values"), (size("recent_values") / 2).cast("int"))
    last_point, second_last_point = (
        try_element_at("recent_places", lit(i)) for i in (-1, -2)
    )
    gap = seconds_between("previous.ts", "ts")
    km = geo.distance_km(geo.geo_point(), last_point)
    user_gap = seconds_between("last_use.ts", "ts")
    user_km = geo.distance_km(geo.geo_point(), col("last_use"))
    return {
        "amount": value,
        "has_fractional_cents": F.abs(value * 100 - rint(value * 100)) > 1e-6,
        "is_near_pin": _is_near_pin_limit(value),
        "n_recent_near_pin": size(F.filter("recent_values", _is_near_pin_limit)),
        "ratio_to_recent": try_divide(value, median),
        "ratio_to_profile": try_divide(value, "profile_avg"),
        "unexplained_limit": col("available_limit")
        - col("previous.available_limit")
        + value,
        "gap_sec": gap,
        "recent_span_sec": seconds_between(array_min("recent_times"), "ts"),
        "km": km,
        "km_from_second_last": geo.distance_km(geo.geo_point(), second_last_point),
        "kmh": geo.speed_kmh(km, F.abs(gap)),
        "is_other_card": col("last_use.card_id") != col("card_id"),
        "user_gap_sec": user_gap,
        "user_km": user_km,
        "user_kmh": geo.speed_kmh(user_km, F.abs(user_gap)),
    }


def _is_near_pin_limit(value: Column) -> Column:
    """Check whether the amount is below the PIN threshold by at most 10%."""
    return (value >= 0.9 * DEFAULT_THRESHOLDS.pin_value) & (
        value < DEFAULT_THRESHOLDS.pin_value
    )


def _final_state(timelines: Timelines) -> Column:
    return when(timelines.is_last(), struct(*timelines.memory_columns())).alias(
        "memory"
    )


def _memory(df: DataFrame, key: str) -> DataFrame:
    return df.dropna(subset="memory").select(key, "memory.*")
