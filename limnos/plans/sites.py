"""Site register jobs: reprojection, territory bridge, coordinate checks, network
flags and request batches of site codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.projection import lambert93_to_wgs84
from limnos.operators.aggregates import key_batches
from limnos.operators.nearest_edge import nearest_edge_distance, polygon_edges
from limnos.operators.spatial import build_territory_bridge, spatial_join
from limnos.sources.tables import Tables


def located(stations: DataFrame) -> DataFrame:
    """Register rows with a Lambert-93 point."""
    return stations.filter((F.col("srid") == 2154) & F.col("coord_x").isNotNull()
                           & F.col("coord_y").isNotNull())


def point_reprojection(stations: DataFrame) -> DataFrame:
    """WGS84 longitude and latitude of every Lambert-93 site."""
    s = located(stations)
    lon, lat = lambert93_to_wgs84("coord_x", "coord_y")
    return s.select("station_id", "station_code", lon.alias("longitude"), lat.alias("latitude"))


def territory_bridge(stations: DataFrame, territories: DataFrame) -> DataFrame:
    """Each located site with every territory containing it, at every level."""
    s = located(stations).select("station_id", "station_code", "coord_x", "coord_y")
    return build_territory_bridge(s, territories).select(
        "station_id", "station_code", "territory_id", "territory_type", "territory_code")


def outside_departements(stations: DataFrame, territories: DataFrame) -> DataFrame:
    """Located sites in no departement, for checking coordinates."""
    s = located(stations).select("station_id", "station_code", "coord_x", "coord_y",
                                 "department_code")
    deps = territories.filter(F.col("territory_type") == "departement")
    inside = spatial_join(s.select("station_id", "coord_x", "coord_y"), deps, "coord_x",
                          "coord_y", ["station_id"], attrs=("territory_id",))
    return s.join(inside.select("station_id"), "station_id", "left_anti")


def region_distance(stations: DataFrame, territories: DataFrame, buffer_m: float = 0.01) -> DataFrame:
    """Distance of each located site from the region, which is all departements together.

    Sites inside or on the edge are 0 m away.  ``in_region`` widens the region by ``buffer_m``, so that
    sites on its very border aren't lost to rounding.
    """
    s = located(stations)
    region = territories.filter(F.col("territory_type") == "departement")
    inside = spatial_join(s.select("station_id", "coord_x", "coord_y"), region, "coord_x", "coord_y", ["station_id"],
                          attrs=("territory_id",)).select("station_id", F.lit(0.0).alias("_inside")).distinct()
    outside = nearest_edge_distance(s.join(inside, "station_id", "left_anti"), polygon_edges(region), "coord_x", "coord_y",
                                    ["station_id"])
    distance = F.coalesce("_inside", "edge_distance")
    return s.join(inside, "station_id", "left").join(outside, "station_id", "left").select(
        "station_id", "station_code", distance.alias("distance_m"),
        F.coalesce(distance <= buffer_m, F.lit(False)).alias("in_region"))


def request_batches(stations: DataFrame, batch_size: int = 200) -> DataFrame:
    """Sorted groundwater site codes joined by commas, ``batch_size`` codes per batch."""
    codes = stations.filter(F.col("station_kind") == "piezometer").select("station_code")
    return key_batches(codes, "station_code", batch_size)


def run_point_reprojection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_reprojection(Tables(spark, tables_dir).stations)


def run_territory_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return territory_bridge(t.stations, t.territories)


def run_outside_departements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outside_departements(t.stations, t.territories)


def run_region_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return region_distance(t.stations, t.territories)


def run_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_batches(Tables(spark, tables_dir).stations)


# Reference SQL (DuckDB): sorted groundwater codes in batches of 200.
REQUEST_BATCHES_SQL = """
WITH c AS (SELECT DISTINCT station_code FROM stations WHERE station_kind = 'piezometer'),
p AS (SELECT station_code, CAST((row_number() OVER (ORDER BY station_code) - 1) // 200 + 1
                               AS INTEGER) AS batch FROM c)
SELECT batch, string_agg(station_code, ',' ORDER BY station_code) AS codes,
       CAST(count(*) AS INTEGER) AS n_codes
FROM p GROUP BY batch
"""
