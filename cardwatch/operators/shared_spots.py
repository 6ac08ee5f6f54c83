"""Graph analysis of shared payment locations: card rings, hotspots and risk propagation.

A spot is a 0.01-degree grid cell, about a kilometre across. The data may be heavily skewed by
spot, card or ring, so every join on those keys is salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    when,
)

from cardwatch.functions import geo
from cardwatch.functions.labels import is_anomaly
from cardwatch.functions.times import HOUR, period_number
from cardwatch.operators.components import connected_components
from cardwatch.operators.skew import SaltedRows, salted_join
from cardwatch.sources.folders import checkpointed

_SPOTS_PER_DEGREE = 100
# Spot IDs are row-major. The row length exceeds the grid width, so adjacency never wraps around.
_ROW_LENGTH = 100_000


def find_card_rings(payments: DataFrame) -> DataFrame:
    """Find groups of cards connected by anomalous payments at the same spot and clock hour.

    Each ring is identified by its smallest card ID.
    """
    spot_hour = concat_ws(" ", "spot", period_number("ts", HOUR)).alias("meeting")
    anomalies = _with_spot(payments).filter(is_anomaly())
    visits = checkpointed(
        anomalies.select(spot_hour, col("card_id").alias("b")).distinct()
    )
    # Linking each card to one hub per spot and hour gives the same components as linking all pairs.
    hubs = visits.groupBy("meeting").agg(F.min("b").alias("a"))
    edges = salted_join(visits, hubs, "meeting", row_id="b").select("a", "b")
    members = checkpointed(
        connected_components(edges.filter(col("a") != col("b")).distinct())
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), count("*").alias("ring_size")
    )
    return salted_join(members, rings, "component", row_id="node").select(
        col("node").alias("card_id"), "ring_id", "ring_size"
    )


def find_hotspot_regions(payments: DataFrame, min_payments: int = 5) -> DataFrame:
    """Find regions of adjacent spots with at least `min_payments` payments each.

    Each region is identified by the cell with the smallest spot ID.
    """
    visits = checkpointed(
        _with_spot(payments)
        .groupBy("spot", "cell_lat", "cell_lon", "card_id")
        .agg(
            count("*").alias("n_payments"), count_if(is_anomaly()).alias("n_anomalies")
        )
    )
    spot_counts = visits.groupBy(col("spot").alias("b")).agg(
        F.sum("n_payments").alias("n")
    )
    hotspots = spot_counts.filter(col("n") >= min_payments).select("b")
    # Link each spot to its higher-ID neighbours, and to itself so an isolated spot forms a region.
    neighbour_offsets = lit([0, 1, _ROW_LENGTH - 1, _ROW_LENGTH, _ROW_LENGTH + 1])
    edges = (
        hotspots.select(col("b").alias("a"), explode(neighbour_offsets).alias("step"))
        .select("a", (col("a") + col("step")).alias("b"))
        .join(hotspots, "b", "semi")
    )
    regions = connected_components(edges)
    return (
        salted_join(
            visits, regions.withColumnRenamed("node", "spot"), "spot", row_id="card_id"
        )
        .groupBy("component")
        .agg(
            min_by("cell_lat", "spot").alias("cell_lat"),
            min_by("cell_lon", "spot").alias("cell_lon"),
            count_distinct("spot").alias("n_cells"),
            F.sum("n_payments").alias("n_payments"),
            count_distinct("card_id").alias("n_cards"),
            F.sum("n_anomalies").alias("n_anomalies"),
        )
        .drop("component")
    )


def propagate_risk(
    payments: DataFrame, steps: int = 10, restart: float = 0.15
) -> DataFrame:
    """Run personalised PageRank on the card-spot graph, seeded by cards with a labelled anomaly.

    The edges are pre-partitioned both by card and by spot, so each iteration shuffles only scores.
    """
    edges = _build_weighted_edges(payments)
    n_sources = edges.filter("is_source").select("card_id").distinct().count()
    initial_risk = col("is_source").cast("double") / max(n_sources, 1)
    card_scores = (
        edges.select("card_id", "is_source").distinct().withColumn("risk", initial_risk)
    )
    risk_from_cards = F.sum(col("risk") * col("share_of_card"))
    risk_from_spots = F.sum(col("risk") * col("share_of_spot"))
    with (
        SaltedRows(edges, "card_id", "spot").partitioned() as edges_by_card,
        SaltedRows(edges, "spot", "card_id").partitioned() as edges_by_spot,
    ):
        for _ in range(steps):
            scored_edges = edges_by_card.join(card_scores.select("card_id", "risk"))
            card_scores = checkpointed(
                edges_by_spot.join(
                    scored_edges.groupBy("spot").agg(risk_from_cards.alias("risk"))
                )
                .groupBy("card_id", "is_source")
                .agg(
                    (restart * initial_risk + (1 - restart) * risk_from_spots).alias(
                        "risk"
                    )
                )
            )
    return card_scores


def _build_weighted_edges(payments: DataFrame) -> DataFrame:
    """Build card-spot edges, weighted by the fraction of each endpoint's score they propagate.

    A spot used by only one card returns its entire score to that card, so such spots are collapsed
    into one edge per card.
    """
    visits = _with_spot(payments).groupBy("card_id", "spot")
    visits = checkpointed(visits.agg(bool_or(is_anomaly()).alias("has_anomaly")))
    card_stats = visits.groupBy("card_id").agg(
        count("*").alias("n_spots"), bool_or("has_anomaly").alias("is_source")
    )
    spot_stats = visits.groupBy("spot").agg(count("*").alias("n_cards"))
    shared_spot = when(col("n_cards") > 1, col("spot")).alias("shared_spot")
    edges = (
        salted_join(visits, spot_stats, "spot", row_id="card_id")
        .groupBy("card_id", "n_cards", shared_spot)
        .agg(F.min("spot").alias("spot"), count("*").alias("n_merged"))
    )
    return checkpointed(
        salted_join(checkpointed(edges), card_stats, "card_id", row_id="spot").select(
            "card_id",
            "is_source",
            "spot",
            (col("n_merged") / col("n_spots")).alias("share_of_card"),
            (1 / col("n_cards")).alias("share_of_spot"),
        )
    )


def _with_spot(payments: DataFrame) -> DataFrame:
    with_cells = payments.filter(geo.has_valid_coordinates()).select(
        "*", *geo.grid_cell(_SPOTS_PER_DEGREE)
    )
    return with_cells.withColumn("spot", _spot_id())


def _spot_id() -> Column:
    return col("cell_lat").cast("bigint") * _ROW_LENGTH + col("cell_lon")
