"""Point-in-polygon joins over territory layers, in planar Lambert-93 metres.

Every polygon's bounding box is cut into square grid cells.  Each point computes its
one cell and joins on it with an equi-join, so a point is only tested against
polygons whose box covers its cell -- never against every polygon.  The exact test is
a ray-casting parity count with an on-edge check, written with Spark's higher-order
array functions so it runs in the JVM.  The ray runs towards +x, so a cell keeps only
the edges level with it that don't end left of it.  Spark broadcasts the cells where
they are small enough, and shuffles both sides by cell where not.

Polygons are ``array<array<array<struct<x,y>>>>``: polygons -> rings (first the
outer ring, then holes) -> closed vertex lists.  A point is inside a territory
when it is inside or on the outer ring of one of its polygons and not strictly
inside one of that polygon's holes (the hole's edge belongs to the polygon).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL = 10_000.0
EDGE_TOLERANCE = 1e-6


def ring_edges(ring: Column) -> Column:
    """Edges of a closed ring as ``array<struct<ax, ay, bx, by>>``."""
    idx = F.sequence(F.lit(0), F.size(ring) - 2)
    return F.transform(idx, lambda i: F.struct(ring[i]["x"].alias("ax"), ring[i]["y"].alias("ay"),
                                               ring[i + 1]["x"].alias("bx"),
                                               ring[i + 1]["y"].alias("by")))


def edge_crossings(edges: Column, px: Column, py: Column) -> Column:
    """Number of edges crossed by the ray from (px, py) towards +x."""
    def step(acc, e):
        straddles = (e["ay"] > py) != (e["by"] > py)
        x_at = (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]
        return acc + F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))
    return F.aggregate(edges, F.lit(0), step)


def on_edges(edges: Column, px: Column, py: Column, tol: float = EDGE_TOLERANCE) -> Column:
    """Whether (px, py) lies on one of the edges, within ``tol`` metres."""
    def on_edge(e):
        dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
        cross = dx * (py - e["ay"]) - dy * (px - e["ax"])
        return ((F.abs(cross) <= F.lit(tol) * F.sqrt(dx * dx + dy * dy))
                & (px >= F.least(e["ax"], e["bx"]) - tol) & (px <= F.greatest(e["ax"], e["bx"]) + tol)
                & (py >= F.least(e["ay"], e["by"]) - tol) & (py <= F.greatest(e["ay"], e["by"]) + tol))
    return F.exists(edges, on_edge)


def polygon_contains(outer_edges: Column, hole_edges: Column, px: Column, py: Column) -> Column:
    """Outer ring contains or touches the point and no hole strictly contains it."""
    in_outer = on_edges(outer_edges, px, py) | \
        (F.pmod(edge_crossings(outer_edges, px, py), F.lit(2)) == 1)
    in_hole = F.exists(hole_edges, lambda h: (F.pmod(edge_crossings(h, px, py), F.lit(2)) == 1)
                       & ~on_edges(h, px, py))
    return in_outer & ~in_hole


def polygon_cells(territories: DataFrame, attrs: Sequence[str], cell: float = DEFAULT_CELL,
                  polygons_col: str = "polygons") -> DataFrame:
    """One row per (territory polygon, grid cell its bounding box touches), carrying
    the polygon's bounding box and the outer and hole edges that a ray from the cell can meet."""
    parts = territories.select(*attrs, F.posexplode(polygons_col).alias("_part", "_rings"))
    outer = F.col("_rings")[0]
    xs = F.transform(outer, lambda v: v["x"])
    ys = F.transform(outer, lambda v: v["y"])
    boxed = parts.select(
        *attrs, "_part", ring_edges(outer).alias("_outer"),
        F.transform(F.slice("_rings", 2, F.greatest(F.size("_rings") - 1, F.lit(0))),
                    ring_edges).alias("_holes"),
        F.array_min(xs).alias("_minx"), F.array_max(xs).alias("_maxx"),
        F.array_min(ys).alias("_miny"), F.array_max(ys).alias("_maxy"))
    c, tol = F.lit(cell), EDGE_TOLERANCE

    def keep(needed):
        return {"_outer": F.filter("_outer", needed), "_holes": F.transform("_holes", lambda hole: F.filter(hole, needed))}

    level = lambda e: ((F.greatest(e["ay"], e["by"]) >= F.col("_tcy") * c - tol)
                       & (F.least(e["ay"], e["by"]) <= (F.col("_tcy") + 1) * c + tol))
    ahead = lambda e: F.greatest(e["ax"], e["bx"]) >= F.col("_tcx") * c - tol
    return (boxed
            .withColumn("_tcy", F.explode(F.sequence(F.floor(F.col("_miny") / c).cast("long"),
                                                     F.floor(F.col("_maxy") / c).cast("long"))))
            .withColumns(keep(level))
            .withColumn("_tcx", F.explode(F.sequence(F.floor(F.col("_minx") / c).cast("long"),
                                                     F.floor(F.col("_maxx") / c).cast("long"))))
            .withColumns(keep(ahead)))


def spatial_join(points: DataFrame, territories: DataFrame, x: str, y: str,
                 key: Sequence[str], attrs: Sequence[str] = ("territory_id", "territory_type",
                                                            "territory_code"),
                 how: str = "inner", cell: float = DEFAULT_CELL) -> DataFrame:
    """Points with every territory containing them, one row per (point, territory).

    ``key`` identifies a point row; ``how='left'`` keeps points inside no
    territory with null attributes.  A point on an edge shared by two territories
    matches both.  Points with a null coordinate match nothing.
    """
    cells = polygon_cells(territories, list(attrs), cell)
    c = F.lit(cell)
    # Missing coordinates become NaN with a null cell, and cells match null-safely:
    # such a point matches no territory cell.  Keeping the located coordinates
    # non-nullable means no not-null filter is inferred from the join condition;
    # that filter would be pushed below, and inline, the (possibly long)
    # projection that computed the coordinates.
    nan = F.lit(float("nan"))
    located = points.select(*key, F.coalesce(F.col(x), nan).alias("_px"),
                            F.coalesce(F.col(y), nan).alias("_py"))
    located = located.withColumns({
        "_cx": F.when(~F.isnan("_px"), F.floor(F.col("_px") / c)).cast("long"),
        "_cy": F.when(~F.isnan("_py"), F.floor(F.col("_py") / c)).cast("long")})
    cell_match = (located["_cx"].eqNullSafe(cells["_tcx"])
                  & located["_cy"].eqNullSafe(cells["_tcy"]))
    cand = located.join(cells, cell_match, "inner").filter(
        (F.col("_px") >= F.col("_minx") - EDGE_TOLERANCE)
        & (F.col("_px") <= F.col("_maxx") + EDGE_TOLERANCE)
        & (F.col("_py") >= F.col("_miny") - EDGE_TOLERANCE)
        & (F.col("_py") <= F.col("_maxy") + EDGE_TOLERANCE))
    hits = (cand.filter(polygon_contains(F.col("_outer"), F.col("_holes"), F.col("_px"), F.col("_py")))
            .select(*key, *attrs).dropDuplicates([*key, *[a for a in attrs][:1]]))
    if how == "inner":
        return points.join(hits, list(key), "inner")
    return points.join(hits, list(key), "left")


def build_territory_bridge(sites: DataFrame, territories: DataFrame, x: str = "coord_x",
                           y: str = "coord_y", key: Sequence[str] = ("station_id",)) -> DataFrame:
    """Many-to-many site-territory table over every territory level."""
    return spatial_join(sites, territories, x, y, key,
                        attrs=("territory_id", "territory_type", "territory_code"))
