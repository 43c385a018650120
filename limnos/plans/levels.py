"""Groundwater levels: incremental load of borehole readings and the three reports.

Readings arrive per borehole (``code_bss``) with a UTC day, an epoch-millisecond
timestamp, depth and level.  The load conforms them to the warehouse schema and
appends only what is newer than the stored mark; the reports read the readings
with borehole attributes from the site register (oldest registration of a code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.scalars import from_epoch_ms
from limnos.operators.joins import first_registration
from limnos.sources.tables import Tables

STATION_ATTRS = ("label", "commune", "altitude", "coord_x", "coord_y")

LOAD_COLUMNS = ("code_bss", "station_id", "measured_at", "measured_on", "level_ngf", "depth",
                "year", "month", "qualification", "continuity", "obtained_by", "status",
                "producer", "load_date")


def borehole_attributes(stations: DataFrame) -> DataFrame:
    """Oldest registration per code, renamed to the readings' key ``code_bss``."""
    return (first_registration(stations, attrs=STATION_ATTRS)
            .withColumnRenamed("station_code", "code_bss"))


def conform_readings(readings: DataFrame, stations: DataFrame, run_date: str, often: bool = False) -> DataFrame:
    """Distinct readings in the warehouse schema, with the borehole's surrogate id.

    Jobs that do this ``often`` join the site register by a shuffle, so it doesn't pass through the driver each time.
    """
    ids = borehole_attributes(stations).select("code_bss", "station_id")
    ids = ids.hint("merge") if often else ids
    r = readings.distinct()
    return r.join(ids, "code_bss", "left").select(
        "code_bss", "station_id",
        from_epoch_ms("timestamp_mesure").alias("measured_at"),
        F.col("date_mesure").alias("measured_on"),
        F.col("niveau_nappe_eau").alias("level_ngf"),
        F.col("profondeur_nappe").alias("depth"),
        F.year("date_mesure").alias("year"), F.month("date_mesure").alias("month"),
        "qualification",
        F.col("nom_continuite").alias("continuity"),
        F.col("mode_obtention").alias("obtained_by"),
        F.col("statut").alias("status"),
        F.col("nom_producteur").alias("producer"),
        F.lit(run_date).cast("date").alias("load_date"))


def level_load(readings: DataFrame, stations: DataFrame, stored_through: str | None = "2020-12-31",
               run_date: str = "2025-01-15", start_date: str = "2005-01-01") -> DataFrame:
    """Conformed readings dated strictly after the stored mark, ready to append.

    ``stored_through`` is the latest stored ``measured_on``; None means an empty
    target, whose mark is ``start_date`` minus one day.  The filter sits on the
    raw date column, so it reaches the Parquet scan.
    """
    mark = (F.lit(stored_through).cast("date") if stored_through is not None
            else F.date_sub(F.lit(start_date).cast("date"), 1))
    fresh = readings.filter(F.col("date_mesure") > mark)
    return conform_readings(fresh, stations, run_date)


def unknown_boreholes(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings whose borehole has no registration, counted per code."""
    reg = stations.select(F.col("station_code").alias("code_bss")).distinct()
    return (readings.join(reg, "code_bss", "left_anti")
            .groupBy("code_bss").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.min("date_mesure").alias("first_date"),
                                     F.max("date_mesure").alias("last_date")))


def latest_month_report(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every reading of the latest calendar month in the table, with borehole attributes.

    The latest date is a scalar subquery evaluated once; repeats are kept.
    """
    latest = readings.agg(F.max("date_mesure")).scalar()
    # the bare date is compared, so that the filter reaches the scan
    month_rows = readings.filter(F.col("date_mesure") >= F.trunc(latest, "month"))
    return month_rows.join(borehole_attributes(stations), "code_bss", "inner").select(
        "code_bss", from_epoch_ms("timestamp_mesure").alias("measured_at"),
        F.col("profondeur_nappe").alias("depth"), F.col("niveau_nappe_eau").alias("level_ngf"),
        "qualification", F.year("date_mesure").alias("year"),
        F.month("date_mesure").alias("month"), *STATION_ATTRS)


def monthly_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean level and depth per borehole, year and month, with borehole attributes."""
    r = readings.distinct()
    agg = (r.groupBy("code_bss", F.year("date_mesure").alias("year"),
                     F.month("date_mesure").alias("month"))
           .agg(F.min("date_mesure").alias("first_date"),
                F.avg("niveau_nappe_eau").alias("mean_level"),
                F.avg("profondeur_nappe").alias("mean_depth"),
                F.count(F.lit(1)).alias("n_readings")))
    return agg.join(borehole_attributes(stations), "code_bss", "inner").select(
        "code_bss", "year", "month", "first_date", "mean_level", "mean_depth", "n_readings",
        "label", "commune", "altitude")


def recent_vs_normals(readings: DataFrame, stations: DataFrame, months: int = 12) -> DataFrame:
    """Trailing-year monthly mean level beside that calendar month's all-year normals.

    Recent rows satisfy ``M - months <= date <= M`` with M the latest date (both
    ends included, so one calendar month can appear from two years and is merged).
    Recent means and normals come from a single aggregation over
    (borehole, calendar month): the recent part is a conditional aggregate.
    """
    r = readings.distinct()
    latest = readings.agg(F.max("date_mesure")).scalar()
    recent = (F.col("date_mesure") >= F.add_months(latest, -months)) & \
             (F.col("date_mesure") <= latest)
    lvl = F.col("niveau_nappe_eau")
    agg = (r.groupBy("code_bss", F.month("date_mesure").alias("month"))
           .agg(F.count_if(recent).alias("_n_recent"),
                F.min(F.when(recent, F.col("date_mesure"))).alias("first_recent_date"),
                F.avg(F.when(recent, lvl)).alias("recent_mean"),
                F.min(lvl).alias("normal_min"), F.max(lvl).alias("normal_max"),
                F.avg(lvl).alias("normal_mean"))
           .filter(F.col("_n_recent") > 0))
    return agg.join(borehole_attributes(stations), "code_bss", "inner").select(
        "code_bss", "month", "first_recent_date", "recent_mean", "normal_min", "normal_max",
        "normal_mean", "label", "commune", "altitude")


# Reference SQL (DuckDB, over views named after the tables) stating each report.

# Trailing-year monthly mean beside the all-year normals of that calendar month.
RECENT_VS_NORMALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM level_readings),
m AS (SELECT max(date_mesure) AS mx FROM level_readings),
st AS (SELECT * FROM stations
       QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY station_id) = 1),
agg AS (
  SELECT code_bss, month(date_mesure) AS month,
         count(*) FILTER (WHERE date_mesure >= mx - INTERVAL 12 MONTH AND date_mesure <= mx) AS nrec,
         min(date_mesure) FILTER (WHERE date_mesure >= mx - INTERVAL 12 MONTH AND date_mesure <= mx)
           AS first_recent_date,
         avg(niveau_nappe_eau) FILTER (WHERE date_mesure >= mx - INTERVAL 12 MONTH
           AND date_mesure <= mx) AS recent_mean,
         min(niveau_nappe_eau) AS normal_min, max(niveau_nappe_eau) AS normal_max,
         avg(niveau_nappe_eau) AS normal_mean
  FROM r, m GROUP BY code_bss, month(date_mesure))
SELECT a.code_bss, CAST(a.month AS INTEGER) AS month, CAST(a.first_recent_date AS DATE)
       AS first_recent_date, a.recent_mean, a.normal_min, a.normal_max, a.normal_mean,
       st.label, st.commune, st.altitude
FROM agg a JOIN st ON st.station_code = a.code_bss WHERE a.nrec > 0
"""

# Readings of the latest calendar month with borehole attributes.
LATEST_MONTH_REPORT_SQL = """
WITH m AS (SELECT max(date_mesure) AS mx FROM level_readings),
st AS (SELECT * FROM stations
       QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY station_id) = 1)
SELECT r.code_bss, make_timestamp(r.timestamp_mesure * 1000) AS measured_at,
       r.profondeur_nappe AS depth, r.niveau_nappe_eau AS level_ngf, r.qualification,
       year(r.date_mesure) AS year, month(r.date_mesure) AS month,
       st.label, st.commune, st.altitude, st.coord_x, st.coord_y
FROM level_readings r, m JOIN st ON st.station_code = r.code_bss
WHERE date_trunc('month', r.date_mesure) = date_trunc('month', m.mx)
"""

# Mean level and depth per borehole, year and month.
MONTHLY_MEANS_SQL = """
WITH r AS (SELECT DISTINCT * FROM level_readings),
st AS (SELECT * FROM stations
       QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY station_id) = 1)
SELECT code_bss, year(date_mesure) AS year, month(date_mesure) AS month,
       min(date_mesure) AS first_date, avg(niveau_nappe_eau) AS mean_level,
       avg(profondeur_nappe) AS mean_depth, count(*) AS n_readings,
       any_value(st.label) AS label, any_value(st.commune) AS commune,
       any_value(st.altitude) AS altitude
FROM r JOIN st ON st.station_code = r.code_bss
GROUP BY code_bss, year(date_mesure), month(date_mesure)
"""

# Conformed readings after the stored mark.
LEVEL_LOAD_SQL = """
WITH r AS (SELECT DISTINCT * FROM level_readings WHERE date_mesure > DATE '2020-12-31'),
st AS (SELECT station_code, min(station_id) AS station_id FROM stations GROUP BY station_code)
SELECT r.code_bss, st.station_id, make_timestamp(r.timestamp_mesure * 1000) AS measured_at,
       r.date_mesure AS measured_on, r.niveau_nappe_eau AS level_ngf, r.profondeur_nappe AS depth,
       year(r.date_mesure) AS year, month(r.date_mesure) AS month, r.qualification,
       r.nom_continuite AS continuity, r.mode_obtention AS obtained_by, r.statut AS status,
       r.nom_producteur AS producer, DATE '2025-01-15' AS load_date
FROM r LEFT JOIN st ON st.station_code = r.code_bss
"""


# Jobs over a folder of delivered tables: (spark, tables_dir) -> DataFrame.

def run_level_load(spark: SparkSession, tables_dir: str, stored_through: str | None = "2020-12-31",
                   run_date: str = "2025-01-15") -> DataFrame:
    t = Tables(spark, tables_dir)
    return level_load(t.level_readings, t.stations, stored_through, run_date)


def run_latest_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return latest_month_report(t.level_readings, t.stations)


def run_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_means(t.level_readings, t.stations)


def run_recent_vs_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return recent_vs_normals(t.level_readings, t.stations)
