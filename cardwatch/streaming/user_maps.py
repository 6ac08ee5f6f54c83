"""Incrementally maintain each user's heat map over the latest payments of all cards in their list.

Each micro-batch rebuilds the maps of cards with new payments and applies the deltas to the maps of
the users who list those cards. A cell that becomes empty stays in the table with a count of zero.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cardwatch.functions import geo
from cardwatch.operators.profiles import explode_user_cards
from cardwatch.operators.summaries import DASHBOARD_POINTS
from cardwatch.sources import decoding
from cardwatch.streaming.dashboards import get_latest_points, filter_by_cards
from cardwatch.streaming.runner import LiveTable, MicroBatch, StreamJob
from cardwatch.streaming.sinks import KeyedTable

_CELLS_PER_DEGREE = 10
_CELL_KEYS = ["cell_lat", "cell_lon"]


def maintain_user_maps(
    messages: DataFrame,
    users: DataFrame,
    job: StreamJob,
    capacity: int = DASHBOARD_POINTS,
) -> LiveTable:
    """Maintain the `cells` and `centres` output tables for the given users.

    `read_user_maps` joins the two tables. Card lists are loaded only on the first start, not on
    restarts. Users without a readable list are reported in the `unreadable_lists` table.
    """
    spark = messages.sparkSession
    cells, centres = _get_output_tables(spark, job.output)
    unreadable_lists = KeyedTable(spark, f"{job.output}/unreadable_lists", ["user_id"])
    user_cards = KeyedTable(spark, f"{job.restart}/lists", ["card_id", "user_id"])
    points = KeyedTable(spark, f"{job.restart}/points", ["card_id", "slot"])
    card_maps = KeyedTable(spark, f"{job.restart}/card_maps", ["card_id"])
    unreadable_lists.initialize(users.filter(isnull("cards")).select("user_id"))
    user_cards.initialize(explode_user_cards(users))

    def process_batch(batch: MicroBatch) -> None:
        payments = batch.cache(decoding.decode_valid_payments(batch.rows))
        affected_user_cards = batch.cache(
            user_cards.read(matching=payments.select("card_id"))
        )
        affected_cards = affected_user_cards.select("card_id")
        old_maps = card_maps.read(batch.id, affected_cards)
        new_points = batch.cache(
            get_latest_points(
                filter_by_cards(payments, affected_cards), old_maps, capacity
            )
        )
        points.upsert(
            new_points.select("card_id", "slot", "point_no", "latitude", "longitude"),
            batch.id,
        )
        new_maps = batch.cache(
            _build_card_maps(points.read(batch.id + 1, affected_cards))
        )
        card_maps.upsert(new_maps, batch.id)

        deltas = batch.cache(
            _sum_by_cell(
                _compute_cell_deltas(old_maps, new_maps).join(
                    affected_user_cards, "card_id"
                ),
                "user_id",
            )
        )
        stored_cells = cells.read(batch.id, deltas.select("user_id", *_CELL_KEYS))
        updated_cells = (
            deltas
            if stored_cells is None
            else _sum_by_cell(deltas.unionByName(stored_cells), "user_id")
        )
        cells.upsert(updated_cells, batch.id)

        full_card_lists = batch.cache(
            user_cards.read(matching=affected_user_cards.select("user_id"))
        )
        user_card_maps = full_card_lists.join(
            card_maps.read(batch.id + 1, full_card_lists.select("card_id")), "card_id"
        )
        means = [
            (F.sum(axis) / F.sum("n_held")).alias(f"centre_{axis}")
            for axis in ("lat", "lon")
        ]
        centres.upsert(user_card_maps.groupBy("user_id").agg(*means), batch.id)

    query = job.start_batches(messages, process_batch, ordered_by="msg_seq")
    return LiveTable(query, lambda: read_user_maps(spark, job.output))


def read_user_maps(spark: SparkSession, output: str) -> DataFrame:
    """Return each user's non-empty cells with payment and card counts, and the user's centroid."""
    cells, centres = _get_output_tables(spark, output)
    return cells.read().filter(col("n_payments") > 0).join(centres.read(), "user_id")


def _get_output_tables(
    spark: SparkSession, output: str
) -> tuple[KeyedTable, KeyedTable]:
    return (
        KeyedTable(spark, f"{output}/cells", ["user_id", *_CELL_KEYS]),
        KeyedTable(spark, f"{output}/centres", ["user_id"]),
    )


def _build_card_maps(points: DataFrame) -> DataFrame:
    """Aggregate points into per-card `cells` and totals; totals include invalid coordinates."""
    cell = when(
        geo.has_valid_coordinates(), struct(*geo.grid_cell(_CELLS_PER_DEGREE))
    ).alias("cell")
    per_cell = points.groupBy("card_id", cell).agg(
        count("*").alias("n_held"),
        F.sum("latitude").alias("lat"),
        F.sum("longitude").alias("lon"),
        F.max("point_no").alias("n_earlier"),
    )
    cell_with_count = struct(
        *(col("cell")[axis].alias(axis) for axis in _CELL_KEYS), "n_held"
    )
    return per_cell.groupBy("card_id").agg(
        collect_list(when(isnotnull("cell"), cell_with_count)).alias("cells"),
        *(F.sum(name).alias(name) for name in ("n_held", "lat", "lon")),
        F.max("n_earlier").alias("n_earlier"),
    )


def _compute_cell_deltas(old_maps: DataFrame | None, new_maps: DataFrame) -> DataFrame:
    def to_signed_counts(maps: DataFrame, sign: int) -> DataFrame:
        counts = {"n_payments": sign * col("n_held"), "n_cards": lit(sign)}
        return maps.select("card_id", inline("cells")).withColumns(counts)

    signed_counts = (
        to_signed_counts(new_maps, 1)
        if old_maps is None
        else to_signed_counts(new_maps, 1).union(to_signed_counts(old_maps, -1))
    )
    return _sum_by_cell(signed_counts, "card_id").filter(col("n_payments") != 0)


def _sum_by_cell(counts: DataFrame, group_key: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_payments", "n_cards"))
    return counts.groupBy(group_key, *_CELL_KEYS).agg(*sums)
