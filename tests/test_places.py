"""Check connected components, hotspots, home locations and card conflicts against brute force."""

import random
from collections import defaultdict
from math import floor

import numpy as np
import pytest

from cardwatch.operators import card_conflicts, components, homes
from cardwatch.plans import evaluation, reports
from cardwatch.plans.sql import equivalent_sql
from tests.support.brute_rules import group_by_key, get_valid_payments
from tests.support.builders import create_input_df, make_payment, write_data_folder
from tests.support.compare import assert_same_rows, run_duckdb_query, read_table_rows


def read_payments_with_valid_coordinates(data_dir):
    payments = get_valid_payments(read_table_rows(data_dir, "payments"))
    return [
        p for p in payments if abs(p["latitude"]) <= 90 and abs(p["longitude"]) <= 180
    ]


def find_connected_components(nodes, get_neighbours):
    """Yield the nodes of each connected component, using breadth-first search."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            component += discovered
        yield frozenset(component)


def test_components_of_chains_stars_and_loops_across_partitions(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(3000)] + [(-1, -n) for n in range(1, 2000)]
    edges += [(2**62, 2**62)]
    edges += [
        (rng.randrange(5000, 7000), rng.randrange(5000, 7000)) for _ in range(1000)
    ]
    rng.shuffle(edges)
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    edges_df = spark.createDataFrame(edges, "a BIGINT, b BIGINT").repartition(16)
    # Disable AQE coalescing so edges span multiple partitions in every iteration, as on a cluster.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        labels = components.connected_components(edges_df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    actual = {
        frozenset(row.node for row in rows)
        for rows in group_by_key(labels, "component").values()
    }
    assert len(labels) == len(adjacency) and actual == set(
        find_connected_components(adjacency, adjacency.get)
    )


def test_hotspot_regions(spark, data_dir):
    cells = defaultdict(list)
    for payment in read_payments_with_valid_coordinates(data_dir):
        cells[
            floor(payment["latitude"] * 100), floor(payment["longitude"] * 100)
        ].append(payment)

    def get_neighbours(cell):
        return [
            (cell[0] + d_lat, cell[1] + d_lon)
            for d_lat in (-1, 0, 1)
            for d_lon in (-1, 0, 1)
        ]

    expected = []
    for region in find_connected_components(
        [cell for cell in cells if len(cells[cell]) >= 5], get_neighbours
    ):
        payments = [payment for cell in region for payment in cells[cell]]
        expected.append(
            {
                "cell_lat": min(region)[0],
                "cell_lon": min(region)[1],
                "n_cells": len(region),
                "n_payments": len(payments),
                "n_cards": len(group_by_key(payments, "card_id")),
                "n_anomalies": sum(payment["anomaly"] is True for payment in payments),
            }
        )
    assert_same_rows(reports.hotspot_regions(spark, data_dir), expected)


def assert_valid_homes(estimates, payments):
    payments_by_user = group_by_key(payments, "user_id")
    counts = {
        user_id: len(user_payments)
        for user_id, user_payments in payments_by_user.items()
    }
    assert {home.user_id: home.n_payments for home in estimates} == counts
    for home in estimates:
        locations = [
            (payment["latitude"], payment["longitude"])
            for payment in payments_by_user[home.user_id]
        ]
        km_from_home, *km_from_locations = total_km(
            [(home.home_lat, home.home_lon), *locations], locations
        )
        assert abs(home.home_lat) <= 90 and abs(home.home_lon) <= 180
        assert home.total_km == pytest.approx(km_from_home, abs=1e-3)
        assert home.total_km <= 0.01 + 1.01 * min(km_from_locations)


def total_km(origins, locations):
    """Return the total haversine distance in km from each origin to all locations."""
    (lat1, lon1), (lat2, lon2) = (
        np.radians(origins).T[:, :, None],
        np.radians(locations).T,
    )
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    haversine = np.clip(np.sin((lat2 - lat1) / 2) ** 2 + lon_term, 0, 1)
    return 2 * 6371 * np.arcsin(np.sqrt(haversine)).sum(axis=1)


def test_home_locations(spark, data_dir):
    assert_valid_homes(
        reports.home_location(spark, data_dir).collect(),
        read_payments_with_valid_coordinates(data_dir),
    )


def test_home_locations_for_geometric_edge_cases(spark):
    rng = random.Random(1)

    def sample_location():
        return rng.uniform(-90, 90), rng.uniform(-180, 180)

    def sample_cluster(lat, lon, count):
        return [(rng.gauss(lat, 0.01), rng.gauss(lon, 0.01)) for _ in range(count)]

    layouts = [
        [(10, 10)],
        [(0, 0), (0, 180)],
        [(90, 0), (90, 120), (-90, 0)],
        [(5, 179.99), (5, -179.99), (5, -179.98), (50, 20)],
        [(50 + n * 1e-7, 20) for n in range(30)],
        sample_cluster(0, 0, 200)
        + sample_cluster(0, 120, 210)
        + sample_cluster(0, -120, 200),
        [sample_location() for _ in range(600)],
        *([sample_location() for _ in range(count)] for count in range(3, 40)),
    ]
    locations = [
        (user_id, *location)
        for user_id, layout in enumerate(layouts)
        for location in layout
    ]
    payments = [
        make_payment(seq, user_id=user_id, latitude=float(lat), longitude=float(lon))
        for seq, (user_id, lat, lon) in enumerate(locations)
    ]
    assert_valid_homes(
        homes.estimate_home_locations(
            create_input_df(spark, "payments", payments)
        ).collect(),
        payments,
    )


def test_card_conflicts_for_user_spanning_many_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(card_conflicts, "_CHUNK_ROWS", 7)
    rng = random.Random(1)
    payments = [
        make_payment(
            seq,
            rng.randrange(-600, 900, 20),
            card_id=rng.choice([1, 1, 1, 2, 3]),
            longitude=rng.choice([0.0, 0.1, 0.4, 5.0]),
        )
        for seq in range(600)
    ]
    folder = write_data_folder(tmp_path, payments=payments)
    expected = run_duckdb_query(folder, equivalent_sql("card_conflict_audit"))
    assert_same_rows(evaluation.card_conflict_audit(spark, folder), expected)


def test_comparisons_grow_subquadratically_for_nearby_payments(
    spark, tmp_path, monkeypatch
):
    original_chunk_pairs = card_conflicts._chunk_pairs
    recorded_pairs = []

    def spy_chunk_pairs(*args):
        recorded_pairs.append(original_chunk_pairs(*args))
        return recorded_pairs[-1]

    monkeypatch.setattr(card_conflicts, "_CHUNK_ROWS", 10)
    monkeypatch.setattr(card_conflicts, "_chunk_pairs", spy_chunk_pairs)
    rng = random.Random(2)
    payments = [
        make_payment(seq, rng.uniform(0, 300), card_id=seq % 400)
        | {axis: rng.uniform(50, 50.3) for axis in ("latitude", "longitude")}
        for seq in range(3000)
    ]
    for size in (1500, 3000):
        folder = write_data_folder(tmp_path / str(size), payments=payments[:size])
        audit = evaluation.card_conflict_audit(spark, folder)
    assert_same_rows(
        audit, run_duckdb_query(folder, equivalent_sql("card_conflict_audit"))
    )
    comparisons_sql = "sum(size(own) * size(other)) FILTER (WHERE NOT is_certain)"
    small_run, large_run = (
        pairs.selectExpr(comparisons_sql, "count_if(is_certain)").first()
        for pairs in recorded_pairs
    )
    assert large_run[0] < 3.6 * small_run[0] and large_run[1] > 0
