"""Per-card dashboard state for anomalies flagged by alarms, which may precede their payments.

A board buffers the card's latest payments and alarms. An incoming alarm flags the first matching
buffered payment and is also buffered. An incoming payment consumes the first matching buffered
alarm. Consuming an alarm affects which others are evicted, so the board is a state machine.
"""

from collections import OrderedDict, defaultdict
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cardwatch.functions.numbers import floor_div
from cardwatch.functions.times import SECOND
from cardwatch.operators import running, state_machine
from cardwatch.operators.matching import MATCH_TOLERANCE
from cardwatch.operators.summaries import DASHBOARD_POINTS
from cardwatch.operators.timelines import N_SEGMENTS, SEGMENT, Timelines
from cardwatch.sources.folders import checkpointed

_FIELDS = (
    "is_alarm",
    "micros",
    "msg_seq",
    "item_pos",
    "value",
    "available_limit",
    "alarm_type",
)
_IS_ALARM, _MICROS = 0, 1

# Segment size for a hot card, as a multiple of board capacity. A segment this large normally
# replaces the whole board, so its result does not depend on earlier segments.
_BOARDS_PER_SEGMENT = 5
_NEVER_EVICTED = 2**31 - 1


def update_boards(
    payments: DataFrame,
    alarms: DataFrame,
    boards: DataFrame | None = None,
    capacity: int = DASHBOARD_POINTS,
) -> DataFrame:
    """Return the boards of cards with new decoded payments or alarms, resuming from `boards`."""
    alarm_events = alarms.select(
        "card_id",
        "msg_seq",
        lit(0).alias("item_pos"),
        "alarm_type",
        lit(True).alias("is_alarm"),
        unix_micros("alarm_time").alias("micros"),
    )
    payment_events = payments.withColumns(
        {"is_alarm": lit(False), "micros": unix_micros("ts")}
    )
    payment_events = _prune_irrelevant_payments(
        payment_events, _get_alarm_seconds(alarm_events, boards), capacity
    )
    events = payment_events.unionByName(alarm_events, allowMissingColumns=True).select(
        "card_id", struct("msg_seq", "item_pos").alias("seq"), *_FIELDS
    )
    cards = Timelines.of(
        events, "card_id", min_segment_rows=_BOARDS_PER_SEGMENT * capacity
    )
    estimate_start = partial(_estimate_start_boards, capacity)
    spec = state_machine.StateMachineSpec(
        partial(_AlarmBoard, capacity), _FIELDS, carry=estimate_start
    )
    states = None if boards is None else boards.select("card_id", state_machine.STATE)
    updated = state_machine.get_final_states(
        state_machine.run_state_machine(cards, spec, states), "card_id"
    )
    if boards is None:
        return updated.withColumn("first_slot", lit(0))
    # Slots form a ring buffer: a new payment reuses the slot of the payment it evicts.
    previous = boards.select(
        "card_id", "first_slot", _buffered_payments().alias("held")
    )
    oldest = _log_position(get(_buffered_payments(), 0))
    n_evicted = size(
        F.filter("held", lambda payment: _log_position(payment) < col("oldest"))
    )
    first_slot = when(isnotnull("held"), (col("first_slot") + n_evicted) % capacity)
    joined = updated.withColumn("oldest", oldest).join(previous, "card_id", "left")
    return joined.select(*updated.columns, first_slot.otherwise(0).alias("first_slot"))


def build_board_timelines(boards: DataFrame) -> DataFrame:
    """Return buffered payments with alarm flags and a per-card `slot`, stable until eviction."""
    buffers = boards.select("card_id", "first_slot", _buffered_payments().alias("held"))
    with_size = buffers.withColumn("n_held", size("held"))
    exploded = with_size.select("*", posexplode("held").alias("position", "payment"))
    slot = (col("first_slot") + col("position")) % col("n_held")
    return exploded.withColumn("slot", slot).select(
        "payment.msg_seq",
        "payment.item_pos",
        "card_id",
        timestamp_micros("payment.micros").alias("ts"),
        "payment.value",
        "payment.available_limit",
        isnotnull("payment.alarm_type").cast("int").alias("flag"),
        "payment.alarm_type",
        "slot",
    )


def _buffered_payments() -> Column:
    return F.filter(state_machine.STATE, lambda event: ~event["is_alarm"])


def _log_position(event: Column) -> Column:
    return struct(
        event["msg_seq"].alias("msg_seq"), event["item_pos"].alias("item_pos")
    )


def _estimate_start_boards(
    capacity: int, all_runs: DataFrame, best_runs: DataFrame
) -> DataFrame:
    """Estimate each segment's initial board, assuming an alarm persists until a run removes it."""
    card_keys = ["card_id", N_SEGMENTS]

    def diff_alarms(runs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        alarms = (
            F.filter(name, lambda event: event["is_alarm"])
            for name in (left_col, right_col)
        )
        return runs.select(
            *card_keys, SEGMENT, explode(array_except(*alarms)).alias("event")
        )

    removed = diff_alarms(all_runs, state_machine.START, state_machine.STATE)
    removed = removed.groupBy("card_id", "event").agg(F.min(SEGMENT).alias("lost_in"))
    added = diff_alarms(best_runs, state_machine.STATE, state_machine.START)
    added = added.join(removed, ["card_id", "event"], "left")
    # An alarm is evicted, at the latest, once `capacity` later alarms have been retained.
    card_window = Window.partitionBy("card_id").orderBy(SEGMENT)
    capacity_window = (
        Window.partitionBy("card_id").orderBy("n_stayed").rangeBetween(0, capacity)
    )
    eviction_bounds = (
        added.groupBy("card_id", SEGMENT)
        .agg(count_if(isnull("lost_in")).alias("n_staying"))
        .withColumn("n_stayed", F.sum("n_staying").over(card_window))
        .withColumn("next", lead(SEGMENT, default=_NEVER_EVICTED).over(card_window))
        .select(
            "card_id",
            SEGMENT,
            F.max("next").over(capacity_window).alias("pushed_out_in"),
        )
    )
    next_segment = col(SEGMENT) + 1
    last_segment = greatest(
        next_segment, least("lost_in", "pushed_out_in", col(N_SEGMENTS) - 1)
    )
    sort_key = struct(col("event.msg_seq"), "event")
    latest_alarms = F.slice(sort_array(collect_list(sort_key), asc=False), 1, capacity)
    alarms = (
        added.join(eviction_bounds, ["card_id", SEGMENT])
        .withColumn(SEGMENT, explode(sequence(next_segment, last_segment)))
        .groupBy(*card_keys, SEGMENT)
        .agg(reverse(latest_alarms)["event"].alias("alarms"))
    )
    payments = best_runs.select(
        *card_keys, next_segment.alias(SEGMENT), _buffered_payments().alias("payments")
    )
    payments = payments.filter(col(SEGMENT) < col(N_SEGMENTS))
    boards = payments.join(alarms, [*card_keys, SEGMENT], "left")
    state = concat("payments", coalesce("alarms", array()))
    return boards.select(*card_keys, SEGMENT, state.alias(state_machine.STATE))


def _get_alarm_seconds(alarm_events: DataFrame, boards: DataFrame | None) -> DataFrame:
    """Return, per card, the seconds in which a payment could match a new or buffered alarm."""
    times = alarm_events.select("card_id", "micros")
    if boards is not None:
        buffered_alarms = boards.select("card_id", inline(state_machine.STATE)).filter(
            "is_alarm"
        )
        times = times.union(buffered_alarms.select(times.columns))
    second = floor_div(col("micros"), SECOND)
    nearby_seconds = explode(sequence(second - 1, second + 1)).alias("second")
    return times.select(
        "card_id", nearby_seconds, lit(True).alias("near_alarm")
    ).distinct()


def _prune_irrelevant_payments(
    payments: DataFrame, alarm_seconds: DataFrame, capacity: int
) -> DataFrame:
    """Drop a hot card's payments that cannot affect its final board, to save state machine work.

    A payment is kept if it may consume an alarm, is in the final buffer, or is buffered alongside
    one that is, since an alarm could then flag it instead.
    """
    cards = Timelines.of(
        payments, "card_id", min_segment_rows=_BOARDS_PER_SEGMENT * capacity
    )
    if cards.cuts is None:
        return payments
    return checkpointed(
        cards.scan_backward({"n_later": running.count()})
        .rows.withColumn("second", floor_div(col("micros"), SECOND))
        .join(alarm_seconds, ["card_id", "second"], "left")
        .filter(col("near_alarm") | (col("n_later") < 2 * capacity))
        .select(payments.columns)
    )


class _EventBuffer:
    """Bounded FIFO buffer for events of one type, indexed by second for matching."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.events = OrderedDict()
        self._by_second = defaultdict(OrderedDict)
        self._numbers = count()

    def add(self, event: tuple) -> None:
        event_id = next(self._numbers)
        micros = event[_MICROS]
        self.events[event_id] = event
        self._by_second[micros // SECOND][event_id] = micros
        if len(self.events) > self.capacity:
            self.remove(next(iter(self.events)))

    def remove(self, event_id: int) -> tuple:
        event = self.events.pop(event_id)
        second = event[_MICROS] // SECOND
        del self._by_second[second][event_id]
        if not self._by_second[second]:
            del self._by_second[second]
        return event

    def first_match(self, micros: int) -> int | None:
        """Return the ID of the earliest arrival within `MATCH_TOLERANCE` of `micros`, if any."""
        candidate_ids = []
        for second in range(micros // SECOND - 1, micros // SECOND + 2):
            for event_id, event_micros in self._by_second.get(second, {}).items():
                if abs(event_micros - micros) <= MATCH_TOLERANCE:
                    candidate_ids.append(event_id)
                    break
        return min(candidate_ids, default=None)


class _AlarmBoard:
    """Buffered events for one card. A payment's last field is the type of its matched alarm."""

    def __init__(self, capacity: int, events: list[tuple]):
        self.payments = _EventBuffer(capacity)
        self.alarms = _EventBuffer(capacity)
        for event in events:
            (self.alarms if event[_IS_ALARM] else self.payments).add(event)

    def step(self, event: tuple) -> None:
        if event[_IS_ALARM]:
            match = self.payments.first_match(event[_MICROS])
            if match is not None:
                self.payments.events[match] = (
                    *self.payments.events[match][:-1],
                    event[-1],
                )
            self.alarms.add(event)
        else:
            match = self.alarms.first_match(event[_MICROS])
            alarm_type = None if match is None else self.alarms.remove(match)[-1]
            self.payments.add((*event[:-1], alarm_type))

    def state(self) -> list[tuple]:
        return [*self.payments.events.values(), *self.alarms.events.values()]
