"""One-to-one reconciliation of internal rule alarms with an external detector's alarms.

Alarms with the same card and type can be paired if they are less than a second apart. Processing
them in time order and greedily taking the oldest unpaired alarm from the other source yields a
maximum matching.
"""

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    unix_micros,
)

from cardwatch.functions.times import SECOND, period_number
from cardwatch.operators import state_machine
from cardwatch.operators.matching import MATCH_TOLERANCE
from cardwatch.operators.timelines import Timelines
from cardwatch.sources.folders import checkpointed

_FIELDS = ("alarm_type", "micros", "is_own", "seq", "payment_seq")
_TYPE, _MICROS, _IS_OWN = range(3)


def with_pairing(internal_alarms: DataFrame, external_alarms: DataFrame) -> DataFrame:
    """Return the alarms from both sources with `is_own` and `is_paired` flags.

    Internal alarms are identified by `seq` and `payment_seq`. External alarms use their
    `alarm_seq` for both columns.
    """
    common_cols = ["card_id", "alarm_type", "alarm_time"]
    internal = internal_alarms.select(
        *common_cols, lit(True).alias("is_own"), "seq", "payment_seq"
    )
    external = external_alarms.select(
        *common_cols, lit(False), "alarm_seq", "alarm_seq"
    )
    alarms = checkpointed(
        internal.union(external).withColumn("micros", unix_micros("alarm_time"))
    )

    candidates = checkpointed(
        _filter_pairing_candidates(alarms).select("card_id", *_FIELDS)
    )
    timelines = Timelines.of(
        candidates.withColumn("rank", struct(*_FIELDS)), "card_id", "rank"
    )
    spec = state_machine.StateMachineSpec(_UnpairedAlarms, _FIELDS)
    pairs = state_machine.get_outputs(
        state_machine.run_state_machine(timelines, spec, None)
    )
    paired = pairs.select(inline(array("rank", state_machine.OUTPUT)))
    flagged = alarms.join(
        paired.withColumn("is_paired", lit(True)), list(_FIELDS), "left"
    )
    return flagged.select(*internal.columns, isnotnull("is_paired").alias("is_paired"))


def count_pairings(alarms: DataFrame) -> DataFrame:
    """Count pairs and each source's total and unpaired alarms, per card and alarm type."""
    is_own = col("is_own")
    is_paired = col("is_paired")
    return alarms.groupBy("card_id", "alarm_type").agg(
        count_if(is_own).alias("n_own"),
        count_if(~is_own).alias("n_outside"),
        count_if(is_own & is_paired).alias("n_paired"),
        count_if(is_own & ~is_paired).alias("n_own_only"),
        count_if(~is_own & ~is_paired).alias("n_outside_only"),
    )


def _filter_pairing_candidates(alarms: DataFrame) -> DataFrame:
    second = period_number("alarm_time", SECOND)
    nearby_seconds = explode(sequence(second - 1, second + 1)).alias("second")
    join_keys = alarms.select(
        "card_id", "alarm_type", (~col("is_own")).alias("is_own"), nearby_seconds
    )
    return alarms.withColumn("second", second).join(
        join_keys.distinct(), join_keys.columns, "semi"
    )


class _UnpairedAlarms:
    """FIFO queue of unpaired alarms from the last second, all with the same type and source."""

    def __init__(self, alarms: list[tuple]):
        self.alarms = deque(alarms)

    def step(self, alarm: tuple) -> tuple | None:
        pending = self.alarms
        if pending and pending[0][_TYPE] != alarm[_TYPE]:
            pending.clear()
        while pending and alarm[_MICROS] - pending[0][_MICROS] > MATCH_TOLERANCE:
            pending.popleft()
        if pending and pending[0][_IS_OWN] != alarm[_IS_OWN]:
            return pending.popleft()
        pending.append(alarm)
        return None

    def state(self) -> list[tuple]:
        return list(self.alarms)
