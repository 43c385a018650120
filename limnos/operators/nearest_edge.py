"""Distance of points from the edges of polygons, without comparing every point with every edge.

The plane is cut into square cells at several sizes, each twice as large as the one before.  The smallest
size at which a point's cell or one beside it holds an edge bounds how far the nearest edge can be: less than
three cells.  Cells four times as large, again with those beside them, therefore hold the nearest edge, and only
edges in them are measured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.operators.spatial import ring_edges

#: Side of the smallest cells, in metres, and how many sizes there are: the largest cells exceed any map.
CELL = 5_000.0
SIZES = 20


def polygon_edges(territories: DataFrame, polygons: str = "polygons") -> DataFrame:
    """``ax``, ``ay``, ``bx`` and ``by`` of each distinct edge of all rings, those of holes too."""
    ring = F.explode(F.flatten(F.col(polygons))).alias("ring")
    edges = territories.select(ring).where("size(ring) > 1").select(F.inline(ring_edges(F.col("ring"))))
    return edges.distinct()


def _cells(edges: DataFrame, size: Column) -> DataFrame:
    """Each edge with the cells (``cx``, ``cy``) that it passes through."""
    span = lambda a, b: F.explode(F.sequence(F.floor(F.least(a, b) / size), F.floor(F.greatest(a, b) / size)))
    boxed = edges.withColumn("cx", span("ax", "bx")).withColumn("cy", span("ay", "by"))
    # a cell is passed if its centre is close enough to the edge's line
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    across = dx * ((F.col("cy") + 0.5) * size - F.col("ay")) - dy * ((F.col("cx") + 0.5) * size - F.col("ax"))
    return boxed.where(F.abs(across) <= (F.abs(dx) + F.abs(dy)) * size * 0.5 * (1 + 1e-9))


def _and_beside(cells: DataFrame) -> DataFrame:
    """Rows repeated for the cells around their own."""
    for name in ("cx", "cy"):
        cells = cells.withColumn(name, F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda step: F.col(name) + step)))
    return cells


def distance_to_edge(px: Column, py: Column) -> Column:
    """Distance from a point to the edge in columns ``ax``, ``ay``, ``bx`` and ``by``."""
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    along = (px - F.col("ax")) * dx + (py - F.col("ay")) * dy
    share = F.when(dx * dx + dy * dy > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), along / (dx * dx + dy * dy)))).otherwise(F.lit(0.0))
    return F.hypot(px - F.col("ax") - share * dx, py - F.col("ay") - share * dy)


def nearest_edge_distance(points: DataFrame, edges: DataFrame, x: str, y: str, key: Sequence[str],
                          cell: float = CELL) -> DataFrame:
    """``key`` and ``edge_distance`` of each row of ``points``, in the unit of the coordinates.

    Points without coordinates are left out, and without edges there are no rows.  ``edges`` are those of
    reference layers; points can be any number.
    """
    size = lambda level: F.lit(cell) * F.pow(F.lit(2.0), level)
    levels = F.explode(F.sequence(F.lit(0), F.lit(SIZES))).alias("level")
    held = _and_beside(_cells(edges.select("*", levels), size(F.col("level"))).select("level", "cx", "cy").distinct()).distinct()

    placed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *key, F.col(x).alias("_px"), F.col(y).alias("_py"),
        F.floor(F.col(x) / cell).alias("_cx"), F.floor(F.col(y) / cell).alias("_cy"))
    # points share cells, so the search for a size is made once for each cell
    own = placed.select("_cx", "_cy").distinct().select("_cx", "_cy", levels)
    up = lambda name: F.floor(F.col(name) / F.pow(F.lit(2.0), F.col("level")))
    sizes = (own.withColumns({"cx": up("_cx"), "cy": up("_cy")}).join(held, ["level", "cx", "cy"])
             .groupBy("_cx", "_cy").agg((F.min("level") + 2).alias("level")))
    near = _and_beside(_cells(edges.select("*", F.explode(F.sequence(F.lit(2), F.lit(SIZES + 2))).alias("level")), size(F.col("level")))).distinct()
    searched = placed.join(sizes, ["_cx", "_cy"]).withColumns({"cx": up("_cx"), "cy": up("_cy")})
    return (searched.join(near, ["level", "cx", "cy"]).groupBy(*key)
            .agg(F.min(distance_to_edge(F.col("_px"), F.col("_py"))).alias("edge_distance")))
