"""Groundwater nitrate: in-region results at groundwater sites, yearly counts and
statistics, site classes from maxima, and registration of unknown sites.

A groundwater site is in the region when its Lambert-93 point lies inside or on
the edge of a departement polygon.  Sites are located once; results are joined
to the located sites by code (a site on a shared edge belongs to both
departements, but counts once in statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.classify import classify_breaks
from limnos.operators.joins import first_registration
from limnos.operators.ranks import with_rank
from limnos.operators.spatial import spatial_join
from limnos.sources.tables import Tables

NITRATE = "1340"
GOOD_STATUS_LIMIT = 50.0    # mg/l: yearly mean below it is good status
# Site classes from the highest concentration, best to worst, left-closed bins (mg/l).
CLASS_BREAKS = (0.0, 10.0, 20.0, 50.0, 100.0, float("inf"))
CLASS_LABELS = ("Très bon", "Bon", "Moyen", "Médiocre", "Mauvais")


def located_sites(stations: DataFrame, territories: DataFrame) -> DataFrame:
    """Groundwater sites (oldest registration) inside a departement: code, id, departement."""
    sites = first_registration(stations, kind="piezometer", attrs=("srid", "coord_x", "coord_y"))
    sites = sites.filter((F.col("srid") == 2154) & F.col("coord_x").isNotNull()
                         & F.col("coord_y").isNotNull())
    deps = territories.filter(F.col("territory_type") == "departement")
    return spatial_join(sites.select("station_code", "station_id", "coord_x", "coord_y"), deps,
                        "coord_x", "coord_y", ["station_code"],
                        attrs=("territory_id", "territory_code")).select(
        "station_code", "station_id", "territory_code")


def nitrate_rows(lab: DataFrame) -> DataFrame:
    return lab.filter((F.col("param_code") == NITRATE) & F.col("result").isNotNull()).distinct()


def nitrate_load(lab: DataFrame, stations: DataFrame, territories: DataFrame) -> DataFrame:
    """One row per in-region nitrate result and containing departement."""
    rows = nitrate_rows(lab)
    return rows.join(located_sites(stations, territories), "station_code", "inner").select(
        "station_code", "station_id", "sample_date", "result", "remark_code", "territory_code")


def in_region_rows(lab: DataFrame, stations: DataFrame, territories: DataFrame) -> DataFrame:
    """Nitrate rows of in-region sites, each row once.

    The reports below take these rows or those of ``nitrate_load``: a site in two departements has all its
    rows twice there, which changes no distinct count, daily mean or maximum.
    """
    codes = located_sites(stations, territories).select("station_code").distinct()
    return nitrate_rows(lab).join(codes, "station_code", "left_semi")


def daily_values(rows: DataFrame) -> DataFrame:
    return rows.groupBy("station_code", "sample_date").agg(F.avg("result").alias("value")) \
        .withColumn("year", F.year("sample_date"))


def yearly_sample_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.year("sample_date").alias("year")).agg(
        F.count_distinct("station_code", "sample_date").alias("n_samples"),
        F.count_distinct("station_code").alias("n_sites"))


def annual_stats(rows: DataFrame) -> DataFrame:
    """Daily-averaged min, max, mean, sample days and days above 50 mg/l per site-year."""
    d = daily_values(rows)
    return d.groupBy("station_code", "year").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("value") > GOOD_STATUS_LIMIT).alias("n_over_50"))


def status_counts(rows: DataFrame) -> DataFrame:
    """Sites monitored, assessed and in good status per year."""
    monitored = rows.groupBy(F.year("sample_date").alias("year")).agg(
        F.count_distinct("station_code").alias("n_monitored"))
    yearly = daily_values(rows).groupBy("station_code", "year").agg(
        F.count("value").alias("_days"), F.avg("value").alias("_mean"))
    assessed = yearly.groupBy("year").agg(
        F.count_if(F.col("_days") > 0).alias("n_assessed"),
        F.count_if(F.col("_mean") < GOOD_STATUS_LIMIT).alias("n_good"))
    return monitored.join(assessed, "year", "left").select(
        "year", "n_monitored", F.coalesce("n_assessed", F.lit(0)).alias("n_assessed"),
        F.coalesce("n_good", F.lit(0)).alias("n_good"))


def site_class(rows: DataFrame) -> DataFrame:
    """Nitrate class of each in-region site from its highest result."""
    mx = rows.groupBy("station_code").agg(
        F.max("result").alias("max_result"))
    label = classify_breaks("max_result", CLASS_BREAKS, CLASS_LABELS, right_closed=False)
    rank = classify_breaks("max_result", CLASS_BREAKS, list(range(1, 6)), right_closed=False)
    return mx.select("station_code", "max_result", rank.cast("int").alias("class_rank"),
                     label.alias("class_label"))


def new_sites(lab: DataFrame, stations: DataFrame) -> DataFrame:
    """Nitrate sampling sites unknown to the register, with new surrogate ids."""
    rows = lab.filter(F.col("param_code") == NITRATE)
    known = stations.select("station_code").distinct()
    unknown = rows.join(known, "station_code", "left_anti").groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_results"), F.min("sample_date").alias("first_date"),
        F.max("sample_date").alias("last_date"))
    max_id = stations.agg(F.max("station_id")).scalar()
    ranked = with_rank(unknown, "_rank", "station_code")
    return ranked.select(
        (F.coalesce(max_id, F.lit(0)) + F.col("_rank")).cast("long").alias("station_id"),
        "station_code", F.concat(F.lit("Site "), F.col("station_code")).alias("label"),
        "n_results", "first_date", "last_date", F.lit("lab_results").alias("source"))


def run_nitrate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return nitrate_load(t.lab_results, t.stations, t.territories)


def run_yearly_sample_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return yearly_sample_counts(in_region_rows(t.lab_results, t.stations, t.territories))


def run_annual_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return annual_stats(in_region_rows(t.lab_results, t.stations, t.territories))


def run_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return status_counts(in_region_rows(t.lab_results, t.stations, t.territories))


def run_site_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return site_class(in_region_rows(t.lab_results, t.stations, t.territories))


def run_new_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return new_sites(t.lab_results, t.stations)


# Reference SQL (DuckDB, over views named after the tables).

# Unknown nitrate sites with new ids after the largest registered id.
NEW_SITES_SQL = """
WITH u AS (SELECT station_code, count(*) AS n_results, min(sample_date) AS first_date,
                  max(sample_date) AS last_date
           FROM lab_results WHERE param_code = '1340'
             AND station_code NOT IN (SELECT station_code FROM stations)
           GROUP BY station_code)
SELECT CAST((SELECT max(station_id) FROM stations)
            + row_number() OVER (ORDER BY station_code) AS BIGINT) AS station_id,
       station_code, 'Site ' || station_code AS label, n_results, first_date, last_date,
       'lab_results' AS source
FROM u
"""
