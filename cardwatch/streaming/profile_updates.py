"""Streaming detection with card profile inserts and updates arriving on the same message log.

A card's last-used time is looked up at its first payment. Its average is looked up whenever a
window fills while its baseline is missing or zero. Lookups use the profile as of that log position,
so alarms do not depend on batch boundaries or restarts.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from cardwatch import schemas
from cardwatch.functions.numbers import finite_or_null
from cardwatch.operators import running
from cardwatch.operators.card_history import History
from cardwatch.operators.detection import Detector
from cardwatch.operators.timelines import Timelines
from cardwatch.sources import decoding
from cardwatch.streaming.detection import (
    init_profile_table,
    format_alarms_for_publishing,
)
from cardwatch.streaming.memory import StateStore
from cardwatch.streaming.runner import LiveTable, MicroBatch, StreamJob
from cardwatch.streaming.sinks import AppendTable, KeyedTable
from cardwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

_INITIAL_MSG_SEQ = -(2**63)


def detect_with_updates(
    messages: DataFrame,
    profiles: DataFrame,
    job: StreamJob,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    forward: Callable[[DataFrame], None] | None = None,
) -> LiveTable:
    """Run detection like `detect_in_messages`, also applying updates from the profile topic.

    Malformed profile messages also go to `rejects`. Valid ones are upserted into `card_profiles`,
    where each field takes its latest value from a profile write, window mean or first payment.
    """
    spark = messages.sparkSession
    detector = _build_detector(limits)
    alarms_table = AppendTable(spark, f"{job.output}/alarms")
    rejects_table = AppendTable(spark, f"{job.output}/rejects")
    profiles_table = init_profile_table(profiles, job)
    state_store = StateStore(spark, job.restart)
    last_writes_table = KeyedTable(spark, f"{job.restart}/last_writes", ["card_id"])
    initial_writes = _to_profile_writes(
        profiles.withColumn("msg_seq", lit(_INITIAL_MSG_SEQ))
    )
    last_writes_table.initialize(initial_writes.select("card_id", "profile"))

    def process_batch(batch: MicroBatch) -> None:
        items = batch.cache(decoding.decode_items(batch.rows))
        decoded_writes = batch.cache(decoding.decode_profile_writes(batch.rows))
        rejects = decoding.get_rejected_items(items).union(
            decoding.get_rejected_items(decoded_writes)
        )
        rejects_table.append(rejects, batch.id)
        valid_writes = decoded_writes.filter(isnull("reason"))
        events = decoding.with_log_position(
            _union_optional(
                decoding.get_accepted_payments(items), _to_profile_writes(valid_writes)
            )
        )
        last_write = running.last_non_null(col("profile"))
        previous_writes = last_writes_table.read(
            batch.id, events.select("card_id")
        ).toDF("card_id", "written")
        timelines = Timelines.of(events, "card_id").scan(
            {"written": last_write}, previous_writes
        )
        as_of_cols = {
            "profile": last_write.including_own("written"),
            "is_last": timelines.is_last(),
        }
        events = batch.cache(
            timelines.rows.withColumns(as_of_cols).select(*events.columns, "is_last")
        )
        latest = events.filter("is_last").select("card_id", "profile")
        last_writes_table.upsert(latest.join(valid_writes, "card_id", "semi"), batch.id)

        payments = events.dropna(subset="ts").drop("is_last")
        state = state_store.recall(payments, batch.id)
        first_payments = batch.cache(_get_first_payments(payments, state.cards))
        card_state = _union_optional(
            first_payments.select("card_id", "greatest_times"), state.cards
        )
        alarms, new_state = detector.advance(
            payments, replace(state, cards=card_state), batch.cache
        )
        formatted_alarms = format_alarms_for_publishing(alarms)
        alarms_table.append(formatted_alarms, batch.id)
        if forward is not None:
            forward(formatted_alarms)
        state_store.update(new_state, batch.id)

        averages = latest.select(
            "card_id", "profile.msg_seq", "profile.avg_value"
        ).union(
            new_state.cards.select("card_id", "learned.msg_seq", "learned.window_mean")
        )
        ts_cols = ["card_id", "msg_seq", "last_ts"]
        changes = _union_optional(
            averages, valid_writes.select(ts_cols).union(first_payments.select(ts_cols))
        )
        profiles_table.upsert(
            _apply_profile_changes(
                profiles_table.read(batch.id, latest.select("card_id")), changes
            ),
            batch.id,
        )

    return LiveTable(
        job.start_batches(messages, process_batch, ordered_by="msg_seq"),
        alarms_table.read,
    )


def _build_detector(limits: Thresholds) -> Detector:
    detector = Detector.of(limits=limits)
    rule = detector.card_rules[schemas.TEN_TIMES_AVERAGE]
    overrides = {
        schemas.TEN_TIMES_AVERAGE: replace(rule, needs=rule.needs | History.LOOKUPS)
    }
    return replace(detector, card_rules={**detector.card_rules, **overrides})


def _to_profile_writes(profiles: DataFrame) -> DataFrame:
    average = finite_or_null(col("avg_value")).alias("avg_value")
    profile = struct("msg_seq", average, "last_ts").alias("profile")
    return profiles.select("card_id", "msg_seq", lit(0).alias("item_pos"), profile)


def _get_first_payments(payments: DataFrame, card_state: DataFrame | None) -> DataFrame:
    """Return the log position and time of the first payment for each card with no prior state.

    `greatest_times` holds the profile's last-used time as of that payment, if there is one.
    """
    first_payment = min_by(struct("msg_seq", "ts", "profile"), "seq").alias("first")
    first_payments = payments.groupBy("card_id").agg(first_payment)
    first_payments = (
        first_payments
        if card_state is None
        else first_payments.join(card_state, "card_id", "anti")
    )
    profile_times = array_compact(array(unix_micros("first.profile.last_ts")))
    return first_payments.select(
        "card_id", "first.msg_seq", "first.ts", profile_times
    ).toDF("card_id", "msg_seq", "last_ts", "greatest_times")


def _apply_profile_changes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    fields = ("avg_value", "last_ts")
    latest_values = changes.groupBy("card_id").agg(
        *(
            max_by(f, when(isnotnull(f), col("msg_seq"))).alias(f"new_{f}")
            for f in fields
        )
    )
    updates = {name: coalesce(f"new_{name}", name) for name in fields}
    return (
        latest_values.join(profiles, "card_id", "left")
        .withColumns(updates)
        .select(profiles.columns)
    )


def _union_optional(df: DataFrame, other: DataFrame | None) -> DataFrame:
    return df if other is None else df.unionByName(other, allowMissingColumns=True)
