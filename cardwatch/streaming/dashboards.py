"""Per-card dashboard tables, updated incrementally from the raw message log.

A dashboard shows only a card's latest payments. Point tables are ring buffers keyed by card and
`slot`, with one slot per displayed point, so upserting into a full buffer evicts the oldest point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardwatch.operators import running, summaries
from cardwatch.operators.alarm_board import build_board_timelines, update_boards
from cardwatch.operators.skew import salted_join
from cardwatch.operators.summaries import DASHBOARD_POINTS
from cardwatch.operators.timelines import Timelines
from cardwatch.sources import decoding
from cardwatch.streaming.runner import LiveTable, MicroBatch, StreamJob
from cardwatch.streaming.sinks import KeyedTable

_CARD_KEYS = ["card_id"]
_POINT_KEYS = ["card_id", "slot"]


def keep_label_dashboards(
    messages: DataFrame,
    known_cards: DataFrame,
    job: StreamJob,
    followed_cards: DataFrame | None = None,
    capacity: int = DASHBOARD_POINTS,
) -> LiveTable:
    """Maintain dashboards that mark anomalies using the producer's labels.

    Covers `followed_cards`, or all cards if None. The output tables are `summary`, `series`,
    `heat_points` and `unknown_cards`. The last lists followed cards that have payments but are
    missing from `known_cards`, and therefore get no dashboard.
    """
    spark = messages.sparkSession
    summary_table = KeyedTable(spark, f"{job.output}/summary", _CARD_KEYS)
    series_table = KeyedTable(spark, f"{job.output}/series", _POINT_KEYS)
    heat_points_table = KeyedTable(spark, f"{job.output}/heat_points", _POINT_KEYS)
    unknown_cards_table = KeyedTable(spark, f"{job.output}/unknown_cards", _CARD_KEYS)
    counts_table = KeyedTable(spark, f"{job.restart}/counts", _CARD_KEYS)

    def process_batch(batch: MicroBatch) -> None:
        payments = filter_by_cards(
            batch.cache(decoding.decode_valid_payments(batch.rows)), followed_cards
        )
        previous_counts = counts_table.read(batch.id, payments.select(_CARD_KEYS))
        points = batch.cache(get_latest_points(payments, previous_counts, capacity))
        totals = points.groupBy(_CARD_KEYS).agg(F.max("point_no").alias("n_earlier"))
        counts_table.upsert(totals, batch.id)
        unknown_cards = totals.join(known_cards, _CARD_KEYS, "anti")
        unknown_cards_table.upsert(
            unknown_cards.withColumnRenamed("n_earlier", "n_payments"), batch.id
        )

        known_points = points.join(known_cards, _CARD_KEYS, "semi")
        series_table.upsert(known_points, batch.id)
        heat_points_table.upsert(
            known_points.select(*_POINT_KEYS, "latitude", "longitude"), batch.id
        )
        series = series_table.read(
            batch.id + 1, totals.select(_CARD_KEYS)
        ).withColumnRenamed("point_no", "seq")
        summary_table.upsert(summaries.summarize_activity(series), batch.id)

    return LiveTable(
        job.start_batches(messages, process_batch, ordered_by="msg_seq"),
        summary_table.read,
    )


def keep_alarm_dashboards(
    messages: DataFrame,
    known_cards: DataFrame,
    job: StreamJob,
    followed_cards: DataFrame | None = None,
    capacity: int = DASHBOARD_POINTS,
) -> LiveTable:
    """Maintain dashboards that mark anomalies using the alarm topic.

    Covers `followed_cards`, or all cards if None. The output table is `timeline`. Unknown cards
    and malformed alarms are skipped.
    """
    spark = messages.sparkSession
    timeline_table = KeyedTable(spark, f"{job.output}/timeline", _POINT_KEYS)
    boards_table = KeyedTable(spark, f"{job.restart}/boards", _CARD_KEYS)
    selected_cards = (
        known_cards
        if followed_cards is None
        else known_cards.join(followed_cards, _CARD_KEYS, "semi")
    )

    def process_batch(batch: MicroBatch) -> None:
        payments = batch.cache(
            filter_by_cards(
                batch.cache(decoding.decode_valid_payments(batch.rows)), selected_cards
            )
        )
        alarms = decoding.get_accepted_alarms(decoding.decode_alarms(batch.rows))
        alarms = batch.cache(
            alarms.select("msg_seq", "card_id", "alarm_time", "alarm_type")
        )
        alarms = batch.cache(filter_by_cards(alarms, selected_cards))
        old_boards = boards_table.read(
            batch.id, payments.select(_CARD_KEYS).union(alarms.select(_CARD_KEYS))
        )
        new_boards = batch.cache(update_boards(payments, alarms, old_boards, capacity))
        boards_table.upsert(new_boards, batch.id)
        points = build_board_timelines(new_boards)
        changed_points = (
            points
            if old_boards is None
            else points.subtract(build_board_timelines(old_boards))
        )
        timeline_table.upsert(changed_points, batch.id)

    return LiveTable(
        job.start_batches(messages, process_batch, ordered_by="msg_seq"),
        timeline_table.read,
    )


def filter_by_cards(decoded: DataFrame, cards: DataFrame | None) -> DataFrame:
    """Filter decoded payments or alarms to the given cards. Return all rows if `cards` is None."""
    if cards is None:
        return decoded
    return salted_join(
        decoded, cards.select(_CARD_KEYS).distinct(), "card_id", "semi", "msg_seq"
    )


def get_latest_points(
    payments: DataFrame, previous_counts: DataFrame | None, capacity: int
) -> DataFrame:
    """Return each card's latest `capacity` payments with their ring buffer slots.

    Point numbering continues from `n_earlier` in `previous_counts`.
    """
    timelines = Timelines.of(payments, "card_id").scan(
        {"n_earlier": running.count()}, previous_counts
    )
    markers = summaries.label_marker_columns()
    return summaries.get_latest_rows(timelines, capacity).select(
        "card_id",
        (col("n_earlier") % capacity).alias("slot"),
        (col("n_earlier") + 1).alias("point_no"),
        *summaries.POINT_FIELDS,
        *(marker.alias(name) for name, marker in markers.items()),
    )
