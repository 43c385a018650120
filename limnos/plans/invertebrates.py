"""Invertebrates: the I2M2 index and its pressure diagnostics from file deliveries.

Deliveries are semicolon files (support code ``13``) whose station codes lost their
leading zeros and whose dates are ISO or day-first text.  The job keeps known
hydrobiology sites, labels series, returns what is newer than stored, and
publishes a wide export of the kept indices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.scalars import pad_code, parse_iso_or_day_first
from limnos.operators.joins import first_registration
from limnos.sources.tables import Tables

INVERTEBRATE_SUPPORT = "13"
# Indices of the wide export: I2M2 and its probability diagnostics.
WIDE_INDICES = ("7613", "8050", "8054", "8055")


def delivered_rows(bio: DataFrame) -> DataFrame:
    """Distinct invertebrate rows with restored station codes and parsed dates."""
    rows = bio.filter(F.col("code_support") == INVERTEBRATE_SUPPORT).distinct()
    return rows.withColumns({"station_code": pad_code("code_station_hydrobio", 8),
                             "sample_date": parse_iso_or_day_first("date_prelevement")})


def index_load(bio: DataFrame, stations: DataFrame, stored_through: str = "2019-12-31",
               run_date: str = "2025-01-15") -> DataFrame:
    """Rows of known hydrobiology sites dated after the stored mark, labelled."""
    rows = delivered_rows(bio).filter(F.col("sample_date").isNotNull()
                                      & (F.col("sample_date") > F.lit(stored_through).cast("date")))
    sites = first_registration(stations, kind="hydrobio")
    return rows.join(sites, "station_code", "inner").select(
        "station_id", "station_code", "sample_date", "code_operation", "code_indice",
        F.concat(F.col("code_indice"), F.lit(" - "), F.col("libelle_indice")).alias("series"),
        F.col("resultat_indice").alias("result"),
        F.lit(run_date).cast("date").alias("load_date"))


def unknown_sites(bio: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows whose site is not registered as a hydrobiology site, per code."""
    rows = delivered_rows(bio)
    known = stations.filter(F.col("station_kind") == "hydrobio").select("station_code").distinct()
    return rows.join(known, "station_code", "left_anti").groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("sample_date").isNull()).alias("n_missing_dates"),
        F.min("sample_date").alias("first_date"), F.max("sample_date").alias("last_date"))


def wide_export(bio: DataFrame, indices=WIDE_INDICES) -> DataFrame:
    """One row per site and date, one named column per kept index (largest value)."""
    rows = delivered_rows(bio).filter(F.col("code_indice").isin(list(indices))
                                      & F.col("sample_date").isNotNull())
    wide = rows.groupBy("station_code", "sample_date").pivot("code_indice", list(indices)) \
        .agg(F.max("resultat_indice"))
    return wide.select("station_code", "sample_date",
                       *[F.col(c).cast("double").alias(f"i_{c}") for c in indices])


def run_index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return index_load(t.bio_results, t.stations)


def run_unknown_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unknown_sites(t.bio_results, t.stations)


def run_wide_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_export(Tables(spark, tables_dir).bio_results)


# Reference SQL (DuckDB, over views named after the tables).
_ROWS = """
d AS (
  SELECT *,
    CASE WHEN regexp_full_match(code_station_hydrobio, '[0-9]+')
              AND length(code_station_hydrobio) < 8
         THEN lpad(code_station_hydrobio, 8, '0') ELSE code_station_hydrobio END AS station_code,
    CAST(CASE WHEN regexp_full_match(date_prelevement, '\\d{4}-\\d{1,2}-\\d{1,2}')
              THEN try_strptime(date_prelevement, '%Y-%m-%d')
              WHEN regexp_full_match(date_prelevement, '\\d{1,2}/\\d{1,2}/\\d{4}')
              THEN try_strptime(date_prelevement, '%d/%m/%Y') END AS DATE) AS sample_date
  FROM (SELECT DISTINCT * FROM bio_results WHERE code_support = '13'))"""

# Known hydrobiology sites after the stored mark, labelled.
INDEX_LOAD_SQL = "WITH" + _ROWS + """,
site AS (SELECT station_code, station_id FROM stations WHERE station_kind = 'hydrobio'
         QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY station_id) = 1)
SELECT site.station_id, d.station_code, d.sample_date, d.code_operation, d.code_indice,
       d.code_indice || ' - ' || d.libelle_indice AS series, d.resultat_indice AS result,
       DATE '2025-01-15' AS load_date
FROM d JOIN site ON site.station_code = d.station_code
WHERE d.sample_date > DATE '2019-12-31'
"""

# Rows of unregistered sites per code.
UNKNOWN_SITES_SQL = "WITH" + _ROWS + """
SELECT station_code, count(*) AS n_rows, count(*) FILTER (WHERE sample_date IS NULL)
         AS n_missing_dates, min(sample_date) AS first_date, max(sample_date) AS last_date
FROM d WHERE station_code NOT IN (SELECT station_code FROM stations
                                  WHERE station_kind = 'hydrobio')
GROUP BY station_code
"""

# One row per site and date, one column per kept index.
WIDE_EXPORT_SQL = "WITH" + _ROWS + """
SELECT station_code, sample_date,
       max(resultat_indice) FILTER (WHERE code_indice = '7613') AS i_7613,
       max(resultat_indice) FILTER (WHERE code_indice = '8050') AS i_8050,
       max(resultat_indice) FILTER (WHERE code_indice = '8054') AS i_8054,
       max(resultat_indice) FILTER (WHERE code_indice = '8055') AS i_8055
FROM d WHERE sample_date IS NOT NULL AND code_indice IN ('7613', '8050', '8054', '8055')
GROUP BY station_code, sample_date
"""
