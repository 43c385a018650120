"""Distance of sites from the region, against all edges."""

from __future__ import annotations

import math
import os
import random

import pytest

from limnos.operators.nearest_edge import nearest_edge_distance, polygon_edges
from limnos.plans import sites

STATIONS = "station_id long, station_code string, srid int, coord_x double, coord_y double"
TERRITORIES = "territory_id long, territory_type string, territory_code string, polygons array<array<array<struct<x:double,y:double>>>>"


def ring(*points: tuple[float, float]) -> list[dict]:
    return [{"x": x, "y": y} for x, y in (*points, points[0])]


def distance(x: float, y: float, edges) -> float:
    found = []
    for ax, ay, bx, by in edges:
        dx, dy = bx - ax, by - ay
        share = max(0, min(1, ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy or 1)))
        found.append(math.hypot(x - ax - share * dx, y - ay - share * dy))
    return min(found)


def test_distances_with_a_hole_and_far_away(spark):
    square = ring((0.0, 0.0), (40e3, 0.0), (40e3, 40e3), (0.0, 40e3))
    hole = ring((10e3, 10e3), (30e3, 10e3), (30e3, 30e3), (10e3, 30e3))
    region = spark.createDataFrame([(1, "departement", "29", [[square, hole]]), (2, "sage", "S", [[hole]])], TERRITORIES)
    points = {"inside": (5e3, 5e3, 0), "edge": (0.0, 7e3, 0), "hole": (20e3, 13e3, 3e3), "middle of the hole": (20e3, 20e3, 10e3),
              "hole's edge": (10e3, 20e3, 0), "near": (-0.005, 9e3, 0.005), "just outside": (-0.5, 9e3, 0.5),
              "corner": (43e3, 44e3, 5e3), "far": (-3e6, -4e6, 5e6)}
    stations = spark.createDataFrame([(k, name, 2154, float(x), float(y)) for k, (name, (x, y, _)) in enumerate(points.items())]
                                     + [(90, "unplaced", 2154, None, 1.0), (91, "degrees", 4326, 1.0, 1.0)], STATIONS)
    found = {row["station_code"]: row for row in sites.region_distance(stations, region).collect()}
    assert {name: row["distance_m"] for name, row in found.items()} == pytest.approx({name: d for name, (*_, d) in points.items()}, abs=1e-6)
    assert {name for name, row in found.items() if row["in_region"]} == {"inside", "edge", "hole's edge", "near"}
    assert sites.region_distance(stations, region.limit(0)).where("in_region OR distance_m IS NOT NULL").count() == 0


@pytest.mark.parametrize("cell", [700.0, 5e3, 90e3])
def test_nearest_edges_equal_all_edges(spark, sf0001, cell):
    edges = polygon_edges(spark.read.parquet(os.path.join(sf0001, "territories.parquet")).where("territory_id % 9 = 0"))
    if cell < 1e3:  # short edges, so that small cells hold few of them
        edges = edges.selectExpr("ax", "ay", "ax + (bx - ax) / 50 AS bx", "ay + (by - ay) / 50 AS by")
    known = [tuple(row) for row in edges.collect()]
    draw = random.Random(8)
    points = [(k, draw.uniform(-3e5, 9e5), draw.uniform(6.3e6, 7.2e6)) for k in range(150)]
    found = nearest_edge_distance(spark.createDataFrame(points, "id long, x double, y double"), edges, "x", "y", ["id"], cell).collect()
    assert {row["id"]: row["edge_distance"] for row in found} == pytest.approx({k: distance(x, y, known) for k, x, y in points}, abs=1e-3)
