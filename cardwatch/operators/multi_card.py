"""The multi-card rule: detect impossible travel between payments on two of a user's cards.

An alarm clears the user's recent payments, so every alarm depends on the ones before it. This is
therefore the only rule that needs a state machine instead of window functions. A vectorized
prefilter rules out nearly all payments, and only the remaining candidates are evaluated row by row.
"""

import math
from bisect import insort
from dataclasses import replace
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    reverse,
    sort_array,
    timestamp_micros,
    unix_micros,
)

from cardwatch import schemas
from cardwatch.functions import geo
from cardwatch.functions.geo import EARTH_RADIUS_KM
from cardwatch.functions.times import HOUR, SECOND
from cardwatch.operators import state_machine
from cardwatch.operators.timelines import Timelines
from cardwatch.thresholds import Thresholds

_ENTRY_FIELDS = ("micros", "card_id", "latitude", "longitude")
_BY_TIME = itemgetter(0)
# The prefilter can still rule out a payment with this many late arrivals in its lookback window.
_LATE_ARRIVALS = 3


def follow_users(
    users: Timelines, limits: Thresholds, memory: DataFrame | None
) -> DataFrame:
    """Compare every payment with the same user's recent payments.

    Pass the result to `get_multi_card_alarms` for the alarms, and to `get_user_state` for the
    state needed to resume later.
    """
    max_entries = limits.payments_per_user

    def merge_latest_entries(earlier: Column, later: Column) -> Column:
        return reverse(
            F.slice(sort_array(concat(earlier, later), asc=False), 1, max_entries)
        )

    make_machine = partial(_RecentPayments, max_entries, limits.multi_card_kmh)
    make_prefilter = partial(_ConflictPrefilter, max_entries, limits.multi_card_kmh)
    spec = state_machine.StateMachineSpec(
        make_machine, _ENTRY_FIELDS, guess=merge_latest_entries, screen=make_prefilter
    )
    required_cols = dict.fromkeys(
        ["seq", users.order, *users.segment_key, *_ENTRY_FIELDS]
    )
    entries = users.rows.withColumn("micros", unix_micros("ts")).select(*required_cols)
    return state_machine.run_state_machine(replace(users, rows=entries), spec, memory)


def get_multi_card_alarms(user_results: DataFrame) -> DataFrame:
    other = col(state_machine.OUTPUT)
    seconds = F.abs(col("micros") - other["micros"]) / SECOND
    km = geo.distance_km(geo.geo_point(), other)
    return state_machine.get_outputs(user_results).select(
        "seq",
        col("seq").alias("payment_seq"),
        "card_id",
        lit(schemas.MULTI_CARD_DISTANCE).alias("alarm_type"),
        timestamp_micros("micros").alias("alarm_time"),
        "user_id",
        other["card_id"].alias("card_id_2"),
        col("latitude").alias("lat1"),
        col("longitude").alias("lon1"),
        other["latitude"].alias("lat2"),
        other["longitude"].alias("lon2"),
        seconds.alias("time_diff_seconds"),
        F.round(km, 2).alias("distance_km"),
        F.round(geo.speed_kmh(km, seconds), 2).alias("estimated_speed_kmh"),
    )


def get_user_state(user_results: DataFrame) -> DataFrame:
    return state_machine.get_final_states(user_results, "user_id")


class _RecentPayments:
    """Bounded buffer of a user's latest payments by event time, reset on each alarm."""

    def __init__(self, max_entries: int, max_kmh: float, entries: list[tuple]):
        self.size = max_entries
        self.degrees_per_micro = math.degrees(max_kmh / EARTH_RADIUS_KM) / HOUR
        self.entries = entries

    def step(self, payment: tuple) -> tuple | None:
        """Add the payment and return the oldest entry that conflicts with it, if any.

        The entry with the latest event time is never compared, even when the payment arrives late.
        """
        micros, card_id, lat, lon = payment
        insort(self.entries, payment, key=_BY_TIME)
        for entry in self.entries[:-1]:
            other_micros, other_card_id, other_lat, other_lon = entry
            if other_card_id != card_id and other_micros != micros:
                max_degrees = abs(micros - other_micros) * self.degrees_per_micro
                if _is_at_least_apart(max_degrees, lat, lon, other_lat, other_lon):
                    self.entries.clear()
                    return entry
        del self.entries[: -self.size]
        return None

    def add_harmless(self, payments: list[tuple]) -> None:
        """Bulk-insert payments that are known not to raise an alarm."""
        self.entries = sorted(self.entries + payments, key=_BY_TIME)[-self.size :]

    def state(self) -> list[tuple]:
        return self.entries


class _ConflictPrefilter:
    """Rules out a payment if its lookback window covers all buffered entries and has no conflict.

    The window covers the buffer if at least `max_entries` of its payments are no older than any
    payment that arrived before the window.
    """

    def __init__(self, max_entries: int, max_kmh: float, batch: pa.RecordBatch):
        micros, card_id, lat, lon = (
            batch[name].fill_null(0).to_numpy() for name in _ENTRY_FIELDS
        )
        lat, lon = np.radians(lat), np.radians(lon)
        points = np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        self.micros = micros
        self.n_last = max_entries + _LATE_ARRIVALS
        self.may_conflict = np.zeros(len(batch), bool)
        for lag in range(1, self.n_last + 1):
            chord = np.linalg.norm(points[:, lag:] - points[:, :-lag], axis=0)
            elapsed = np.abs(micros[lag:] - micros[:-lag])
            max_radians = elapsed * (max_kmh / EARTH_RADIUS_KM / HOUR)
            # Arc length is at most pi / 2 times the chord length.
            may_exceed_speed = (elapsed > 0) & (1.6 * chord + 1e-12 >= max_radians)
            self.may_conflict[lag:] |= may_exceed_speed & (
                card_id[lag:] != card_id[:-lag]
            )
        lookback_times = sliding_window_view(
            np.pad(micros, (self.n_last, 0)), self.n_last
        )
        self.oldest_needed = np.sort(lookback_times, axis=1)[:, -max_entries]

    def run(
        self, machine: _RecentPayments, rows: list[tuple], start: int, stop: int
    ) -> dict:
        alarms = {}
        for index in self._suspects(machine.entries, start, stop):
            machine.add_harmless(rows[start:index])
            if (conflicting_entry := machine.step(rows[index])) is not None:
                alarms[index] = conflicting_entry
            start = index + 1
        machine.add_harmless(rows[start:stop])
        return alarms

    def _suspects(self, entries: list[tuple], start: int, stop: int) -> list[int]:
        is_candidate = self.may_conflict[start:stop].copy()
        max_event_times = np.maximum.accumulate(self.micros[start:stop])[: -self.n_last]
        if entries:
            is_candidate[: self.n_last] = True
            max_event_times = np.maximum(max_event_times, _BY_TIME(entries[-1]))
        is_candidate[self.n_last :] |= (
            self.oldest_needed[start + self.n_last : stop] < max_event_times
        )
        return (start + np.flatnonzero(is_candidate)).tolist()


def _is_at_least_apart(
    degrees: float, lat1: float, lon1: float, lat2: float, lon2: float
) -> bool:
    """Check whether two points are at least `degrees` of arc apart.

    Cheap upper bounds avoid the trigonometry for most pairs.
    """
    if degrees > 180 or degrees > abs(lat1 - lat2) + abs(lon1 - lon2):
        return False
    chord = math.dist(_unit_vector(lat1, lon1), _unit_vector(lat2, lon2))
    return chord >= 2 * math.sin(math.radians(degrees) / 2)


def _unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
