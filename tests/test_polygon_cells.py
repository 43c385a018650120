"""Points in polygons that span many grid cells, held against a test of all edges."""

from __future__ import annotations

import math
import random

from limnos.operators.spatial import spatial_join


def inside(ring, x, y):
    """Whether a ray from the point crosses an odd number of edges."""
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            odd = not odd
    return odd


def test_cells_keep_every_edge_that_counts(spark):
    chance = random.Random(3)

    def star(x, y, radius):
        ring = [(x + r * math.cos(k * math.tau / 40), y + r * math.sin(k * math.tau / 40))
                for k in range(40) for r in [radius * chance.uniform(0.5, 1)]]
        return ring + ring[:1]

    polygons = {k: [star(x, y, 45_000), star(x, y, 12_000)] for k, (x, y) in enumerate([(0, 0), (30_000, 10_000), (-70_000, 5_000)])}
    territories = spark.createDataFrame([(k, [rings]) for k, rings in polygons.items()],
                                        "territory_id long, polygons array<array<array<struct<x: double, y: double>>>>")
    points = {k: (chance.uniform(-120_000, 80_000), chance.uniform(-50_000, 60_000)) for k in range(3000)}
    points |= {3000 + k: (10_000.0 * (k % 15 - 9), 10_000.0 * (k // 15 - 4)) for k in range(135)}  # corners of cells
    frame = spark.createDataFrame([(k, *p) for k, p in points.items()], "id long, x double, y double")
    found = {(r["id"], r["territory_id"]) for r in spatial_join(frame, territories, "x", "y", ["id"], attrs=("territory_id",)).collect()}
    assert found == {(k, t) for k, p in points.items() for t, (outer, hole) in polygons.items() if inside(outer, *p) and not inside(hole, *p)}
    assert len(found) > 1000
