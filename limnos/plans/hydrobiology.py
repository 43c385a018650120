"""Hydrobiology: biological index results located, registered, resolved, classified,
aggregated into yearly classes, loaded incrementally and published per territory.

Results come from two channels: the web service (``source = 'api'``) and file
deliveries (``'csv'``), whose station codes lost their leading zero and whose
dates are day-first text.  Classes come from the band table: a result is in a band
when ``lower_bound <= result < upper_bound`` on valid bands of its index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.projection import lambert93_to_wgs84
from limnos.functions.scalars import has_member, null_sentinel, pad_code, parse_iso_or_day_first
from limnos.operators.aggregates import box_stats
from limnos.operators.joins import band_join_keyed, first_registration
from limnos.operators.quality import unresolved_report
from limnos.operators.relational import dedupe_keep_first
from limnos.operators.ranks import with_rank
from limnos.operators.spatial import spatial_join
from limnos.sources.tables import Tables

# Index codes that receive a quality class (I2M2 is 7613).
CLASSED_INDICES = ("5856", "5910", "7036", "1000", "2527", "6951", "2928", "7613")
# Unit labels of the service mapped to the unit dictionary.
UNIT_IDS = {"Unité inconnue": 0, "n": 214, "‰ vs SMOW": 32}
RIVER_NETWORK = "0000000052"    # river surveillance network code
OVERALL_SERIES = "Classe - Qualité biologique Globale"
LOAD_COLUMNS = ("site_id", "station_code", "sample_date", "code_indice", "code_support",
                "result", "unit_id", "class_id", "qualification")
APPEND_KEY = ("site_id", "station_code", "sample_date", "code_indice", "code_support", "result")
EXPORT_YEARS = tuple(range(2005, 2025))


def analysis_rows(bio: DataFrame) -> DataFrame:
    """Distinct results with restored codes, parsed dates and sentinels made null."""
    return bio.distinct().withColumns({
        "station_code": pad_code("code_station_hydrobio", 8),
        "sample_date": parse_iso_or_day_first("date_prelevement"),
        "result": null_sentinel("resultat_indice", (-999, 999)),
    })


def _unit_id() -> F.Column:
    expr = None
    for label, uid in UNIT_IDS.items():
        cond = F.col("unite_indice") == label
        expr = F.when(cond, F.lit(uid)) if expr is None else expr.when(cond, F.lit(uid))
    return expr.cast("int")


def resolved_rows(bio: DataFrame, stations: DataFrame, bands: DataFrame) -> DataFrame:
    """Analysis rows with a result, with site, unit and class ids resolved (misses null)."""
    rows = analysis_rows(bio).filter(F.col("result").isNotNull())
    ids = first_registration(stations).withColumnRenamed("station_id", "site_id")
    rows = rows.join(ids, "station_code", "left")
    b = bands.select(F.col("param_code").alias("_bp"), F.col("class_id"),
                     F.col("lower_bound"), F.col("upper_bound"), F.col("valid"))
    rows = band_join_keyed(rows, b, "code_indice", "result", band_key="_bp", how="left")
    return rows.withColumns({"unit_id": _unit_id(),
                             "qualification": F.col("code_qualification").try_cast("int")})


def hydrobiology_load(bio: DataFrame, stations: DataFrame, bands: DataFrame) -> DataFrame:
    """Analysis fact rows ready for the warehouse."""
    return resolved_rows(bio, stations, bands).select(*LOAD_COLUMNS)


def only_classed(resolved: DataFrame) -> DataFrame:
    """Of ``resolved_rows``, those of classed indices inside a valid band."""
    return resolved.filter(F.col("class_id").isNotNull() & F.col("sample_date").isNotNull()
                           & F.col("code_indice").isin(list(CLASSED_INDICES)))


def classed_rows(bio: DataFrame, bands: DataFrame) -> DataFrame:
    """The same rows without their sites, straight from the results."""
    rows = analysis_rows(bio).filter(F.col("result").isNotNull() & F.col("sample_date").isNotNull()
                                     & F.col("code_indice").isin(list(CLASSED_INDICES)))
    rows = rows.withColumn("qualification", F.col("code_qualification").try_cast("int"))
    b = bands.select(F.col("param_code").alias("_bp"), "class_id", "lower_bound", "upper_bound",
                     "valid")
    return band_join_keyed(rows, b, "code_indice", "result", band_key="_bp", how="inner")


def annual_class(classed: DataFrame) -> DataFrame:
    """Worst class, mean value and highest qualification per site, index and year."""
    return classed.groupBy(
        "station_code", "code_indice", F.year("sample_date").alias("year")).agg(
        F.max("class_id").alias("class_id"), F.avg("result").alias("mean_result"),
        F.max("qualification").alias("max_qualification"))


def overall_class(classed: DataFrame) -> DataFrame:
    """Worst class among the classed indices per site and year."""
    return classed.groupBy(
        "station_code", F.year("sample_date").alias("year")).agg(
        F.max("class_id").alias("overall_class_id")).withColumn("series", F.lit(OVERALL_SERIES))


def series_rows(annual: DataFrame, overall: DataFrame, bio: DataFrame) -> DataFrame:
    """Yearly series per site: class, index value and qualification per index, and
    the overall class.  Labels use the smallest label text of each index code in ``bio``."""
    labels = bio.groupBy("code_indice").agg(F.min("libelle_support").alias("_sup"),
                                            F.min("libelle_indice").alias("_ind"))
    ann = annual.join(labels, "code_indice", "left")
    per_index = ann.select("station_code", "year", F.explode(F.array(
        F.struct(F.concat(F.lit("Classe - "), F.col("_sup")).alias("series"),
                 F.col("class_id").cast("double").alias("result")),
        F.struct(F.concat(F.lit("Indice - "), F.col("_ind"), F.lit(" - "), F.col("code_indice"))
                 .alias("series"), F.col("mean_result").alias("result")),
        F.struct(F.concat(F.lit("Qualification - "), F.col("_ind"), F.lit(" - "),
                          F.col("code_indice")).alias("series"),
                 F.col("max_qualification").cast("double").alias("result")),
    )).alias("_s")).select("station_code", "year", "_s.series", "_s.result")
    per_index = per_index.groupBy("station_code", "series", "year").agg(
        F.max("result").alias("result"))
    return per_index.unionByName(overall.select(
        "station_code", "series", "year", F.col("overall_class_id").cast("double").alias("result")))


def yearly_series(bio: DataFrame, bands: DataFrame) -> DataFrame:
    """``series_rows`` straight from the results."""
    classed = classed_rows(bio, bands)
    return series_rows(annual_class(classed), overall_class(classed), bio)


def site_points(stations: DataFrame) -> DataFrame:
    """Lambert-93 point of each code (oldest registration with EPSG 2154)."""
    pts = first_registration(stations.filter(F.col("srid") == 2154),
                             attrs=("coord_x", "coord_y"))
    return pts.filter(F.col("coord_x").isNotNull() & F.col("coord_y").isNotNull())


def territory_series(rows: DataFrame, stations: DataFrame, territories: DataFrame) -> DataFrame:
    """Series rows repeated for every territory containing the site (intended fan-out).

    Sites are located once (one point-in-polygon test per site) and the series
    rows are joined to that bridge by code.
    """
    pts = site_points(stations).select("station_code", "coord_x", "coord_y")
    bridge = spatial_join(pts, territories, "coord_x", "coord_y", ["station_code"],
                          attrs=("territory_id", "territory_type", "territory_code"))
    return rows.join(bridge.select("station_code", "territory_type", "territory_code"),
                     "station_code", "inner").select(
        "territory_type", "territory_code", "station_code", "year", "series", "result")


def series_export(rows: DataFrame, years=EXPORT_YEARS) -> DataFrame:
    """One row per series and site, one named column per year."""
    rows = rows.filter(F.col("result").isNotNull())
    wide = rows.groupBy("series", "station_code").pivot("year", list(years)).agg(
        F.max("result"))
    return wide.select("series", "station_code",
                       *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years])


def site_registration(bio: DataFrame, stations: DataFrame, run_date: str = "2025-01-15"
                      ) -> DataFrame:
    """New sites with surrogate ids and both Lambert-93 and WGS84 coordinates.

    Ids continue after the largest registered id in ascending code order; the
    ranking window runs over the new codes only.
    """
    rows = bio.select(pad_code("code_station_hydrobio", 8).alias("station_code"),
                      "coordonnee_x", "coordonnee_y")
    known = stations.select("station_code").distinct()
    new = rows.join(known, "station_code", "left_anti").groupBy("station_code").agg(
        F.min(F.struct("coordonnee_x", "coordonnee_y")).alias("_p"))
    max_id = stations.agg(F.max("station_id")).scalar()
    lon, lat = lambert93_to_wgs84(F.col("_p.coordonnee_x"), F.col("_p.coordonnee_y"))
    ranked = with_rank(new, "_rank", "station_code")
    return ranked.select(
        (F.coalesce(max_id, F.lit(0)) + F.col("_rank")).cast("long").alias("site_id"),
        "station_code", F.col("_p.coordonnee_x").alias("coord_x"),
        F.col("_p.coordonnee_y").alias("coord_y"), lon.alias("longitude"),
        lat.alias("latitude"), F.lit(2154).alias("projection_id"),
        F.lit("bio_results").alias("source"), F.lit(run_date).cast("date").alias("updated_on"))


def unresolved_codes(resolved: DataFrame) -> DataFrame:
    """Failed lookups per dimension (site, unit, class) over ``resolved_rows``."""
    return unresolved_report(resolved, {
        "site": (F.col("site_id").isNull(), F.col("station_code")),
        "unit": (F.col("unit_id").isNull(), F.col("unite_indice")),
        "class": (F.col("class_id").isNull() & F.col("code_indice").isin(list(CLASSED_INDICES)),
                  F.col("code_indice")),
    })


def append_new(delivery: DataFrame, target: DataFrame) -> DataFrame:
    """Delivery rows whose composite key is not stored (null equals null), one per key.

    Among delivery rows sharing a key the smallest class, then qualification,
    nulls last, is kept.  Re-running after loading the result returns nothing.
    """
    d = delivery.distinct()
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in APPEND_KEY]).distinct()
    cond = None
    for k in APPEND_KEY:
        c = d[k].eqNullSafe(t[f"_t_{k}"])
        cond = c if cond is None else cond & c
    fresh = d.join(t, cond, "left_anti")
    return dedupe_keep_first(fresh, list(APPEND_KEY),
                             [F.col("class_id").asc_nulls_last(),
                              F.col("qualification").asc_nulls_last(),
                              F.col("unit_id").asc_nulls_last()])


def append_new_from_channels(bio: DataFrame, stations: DataFrame, bands: DataFrame) -> DataFrame:
    """Service rows stand for the stored table, file rows for the new delivery."""
    target = hydrobiology_load(bio.filter(F.col("source") == "api"), stations, bands)
    delivery = hydrobiology_load(bio.filter(F.col("source") == "csv"), stations, bands)
    return append_new(delivery, target)


def network_flags(stations: DataFrame) -> DataFrame:
    """Whether each biological site belongs to the river surveillance network."""
    s = stations.filter(F.col("station_kind") == "hydrobio")
    return s.select("station_id", "station_code",
                    has_member("networks", RIVER_NETWORK).alias("in_network"),
                    F.when(F.col("networks").isNull(), F.lit(0))
                    .otherwise(F.size("networks")).cast("int").alias("n_networks"))


def index_box_stats(bio: DataFrame) -> DataFrame:
    """Box-plot statistics per index over distinct results, sentinels left out."""
    v = bio.distinct().select("code_indice", null_sentinel("resultat_indice").alias("v"))
    return box_stats(v, ["code_indice"], "v")


def run_hydrobiology_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hydrobiology_load(t.bio_results, t.stations, t.quality_bands)


def run_annual_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return annual_class(classed_rows(t.bio_results, t.quality_bands))


def run_overall_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return overall_class(classed_rows(t.bio_results, t.quality_bands))


def run_territory_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return territory_series(yearly_series(t.bio_results, t.quality_bands), t.stations, t.territories)


def run_series_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return series_export(yearly_series(t.bio_results, t.quality_bands))


def run_site_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return site_registration(t.bio_results, t.stations)


def run_unresolved_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unresolved_codes(resolved_rows(t.bio_results, t.stations, t.quality_bands))


def run_append_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return append_new_from_channels(t.bio_results, t.stations, t.quality_bands)


def run_network_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network_flags(Tables(spark, tables_dir).stations)


def run_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_box_stats(Tables(spark, tables_dir).bio_results)


# Reference SQL (DuckDB, over views named after the tables).
_ANALYSIS = """
a AS (
  SELECT *,
    CASE WHEN regexp_full_match(code_station_hydrobio, '[0-9]+')
              AND length(code_station_hydrobio) < 8
         THEN lpad(code_station_hydrobio, 8, '0') ELSE code_station_hydrobio END AS station_code,
    CAST(CASE WHEN regexp_full_match(date_prelevement, '\\d{4}-\\d{1,2}-\\d{1,2}')
              THEN try_strptime(date_prelevement, '%Y-%m-%d')
              WHEN regexp_full_match(date_prelevement, '\\d{1,2}/\\d{1,2}/\\d{4}')
              THEN try_strptime(date_prelevement, '%d/%m/%Y') END AS DATE) AS sample_date,
    CASE WHEN resultat_indice IN (-999, 999) THEN NULL ELSE resultat_indice END AS result
  FROM (SELECT DISTINCT * FROM bio_results))"""
_CLASSED = """,
c AS (SELECT a.*, b.class_id FROM a JOIN quality_bands b
      ON b.valid = 1 AND b.param_code = a.code_indice AND b.lower_bound <= a.result
         AND a.result < b.upper_bound
      WHERE a.result IS NOT NULL AND a.sample_date IS NOT NULL
        AND a.code_indice IN ('5856', '5910', '7036', '1000', '2527', '6951', '2928', '7613'))"""

# Worst class, mean value and highest qualification per site, index and year.
ANNUAL_CLASS_SQL = "WITH" + _ANALYSIS + _CLASSED + """
SELECT station_code, code_indice, CAST(year(sample_date) AS INTEGER) AS year,
       max(class_id) AS class_id, avg(result) AS mean_result,
       max(TRY_CAST(code_qualification AS INTEGER)) AS max_qualification
FROM c GROUP BY station_code, code_indice, year(sample_date)
"""

# Worst class among the classed indices per site and year.
OVERALL_CLASS_SQL = "WITH" + _ANALYSIS + _CLASSED + """
SELECT station_code, CAST(year(sample_date) AS INTEGER) AS year,
       max(class_id) AS overall_class_id, 'Classe - Qualité biologique Globale' AS series
FROM c GROUP BY station_code, year(sample_date)
"""

# Analysis fact rows with resolved site, unit and class.
HYDROBIOLOGY_LOAD_SQL = "WITH" + _ANALYSIS + """,
site AS (SELECT station_code, station_id FROM stations
         QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY station_id) = 1)
SELECT site.station_id AS site_id, a.station_code, a.sample_date, a.code_indice, a.code_support,
       a.result,
       CAST(CASE a.unite_indice WHEN 'Unité inconnue' THEN 0 WHEN 'n' THEN 214
            WHEN '‰ vs SMOW' THEN 32 END AS INTEGER) AS unit_id,
       b.class_id, TRY_CAST(a.code_qualification AS INTEGER) AS qualification
FROM a LEFT JOIN site ON site.station_code = a.station_code
LEFT JOIN quality_bands b ON b.valid = 1 AND b.param_code = a.code_indice
     AND b.lower_bound <= a.result AND a.result < b.upper_bound
WHERE a.result IS NOT NULL
"""

# Box-plot statistics per index.
BOX_STATS_SQL = """
WITH v AS (SELECT code_indice, resultat_indice AS v FROM (SELECT DISTINCT * FROM bio_results)
           WHERE resultat_indice IS NOT NULL AND resultat_indice NOT IN (-999, 999)),
q AS (SELECT code_indice, count(*) AS n, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.code_indice, n, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (code_indice) GROUP BY q.code_indice, n, q1, median, q3
"""

# Membership of the river surveillance network.
NETWORK_FLAGS_SQL = """
SELECT station_id, station_code, coalesce(list_contains(networks, '0000000052'), false)
         AS in_network, CAST(coalesce(len(networks), 0) AS INTEGER) AS n_networks
FROM stations WHERE station_kind = 'hydrobio'
"""
