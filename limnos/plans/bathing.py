"""Bathing water: cyanobacteria analyses, monitoring seasons, bans and alerts.

Labs type every value as text: thousands separated by (no-break) spaces, decimal
commas, censored values (``<0,3``), ``N.D.``, ``non mesure``.  The sheet is
unpivoted into one censored result per sample and series and resolved against the
site register.  The monitoring season is fixed: 15 June to 15 September.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.censored import above, parse_censored
from limnos.functions.scalars import (derive_ratio, overlap_days, parse_integer, parse_number,
                                      strip_ws, trim_ws)
from limnos.operators.joins import first_registration
from limnos.operators.timeseries import exceedance_days
from limnos.sources.tables import Tables

# Sheet columns unpivoted into series, in sheet order.
SERIES_COLUMNS = ("colonies_pct", "cell_count", "toxigenic_cells", "toxigenic_biovolume",
                  "microcystins", "anatoxin", "cylindrospermopsin", "saxitoxin")
TOXINS = ("microcystins", "anatoxin", "cylindrospermopsin", "saxitoxin")

NETWORK_CODE = "0000000024"   # bathing-water monitoring network
DAY_UNIT = "61"               # unit code for days
CELL_LIMIT = 100_000          # cells per ml above which a sample exceeds
ALERT1_BIOVOLUME = 1.0        # mm3/l of toxigenic cyanobacteria
# Toxin thresholds of the second alert level, in µg/l.
ALERT2_LIMITS = {"microcystins": 0.3, "anatoxin": 0.0, "cylindrospermopsin": 42.0,
                 "saxitoxin": 30.0}


def season_bounds(year: Column) -> tuple[Column, Column]:
    """15 June and 15 September of ``year``."""
    return F.make_date(year, F.lit(6), F.lit(15)), F.make_date(year, F.lit(9), F.lit(15))


def site_ids(stations: DataFrame) -> DataFrame:
    return first_registration(stations).withColumnRenamed("station_code", "site_code") \
        .withColumnRenamed("station_id", "site_id")


def analysis_fact(analyses: DataFrame, stations: DataFrame) -> DataFrame:
    """One censored result per distinct sample row and series."""
    rows = analyses.distinct()
    stacked = rows.select(
        "site_code", "sample_date", "sample_code",
        F.explode(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).alias("cell"))
                            for c in SERIES_COLUMNS])).alias("_s"))
    parsed = stacked.select("site_code", "sample_date", "sample_code", "_s.series",
                            parse_censored(F.col("_s.cell")).alias("_p"))
    code = F.coalesce(F.col("sample_code"),
                      F.concat(F.col("site_code"), F.date_format("sample_date", "yyyyMMdd")))
    out = parsed.join(site_ids(stations), "site_code", "left")
    return out.select("site_id", "site_code", "sample_date", code.alias("sample_code"),
                      "series", F.col("_p.remark_code").alias("remark_code"),
                      F.col("_p.result").alias("result"), F.col("_p.loq").alias("loq"),
                      F.lit(NETWORK_CODE).alias("network_code"))


def season_fact(analyses: DataFrame, stations: DataFrame) -> DataFrame:
    """One monitoring-season row per site and year with samples."""
    sy = analyses.select("site_code", F.year("sample_date").alias("year")).distinct()
    start, end = season_bounds(F.col("year"))
    out = sy.join(site_ids(stations), "site_code", "left")
    return out.select("site_id", "site_code", "year", start.alias("season_start"),
                      end.alias("season_end"), F.datediff(end, start).alias("season_days"),
                      F.lit(NETWORK_CODE).alias("network_code"), F.lit(DAY_UNIT).alias("unit_code"))


def site_list(analyses: DataFrame, stations: DataFrame) -> DataFrame:
    """Sampled sites with registered name and position and their sampling span."""
    span = analyses.distinct().groupBy("site_code").agg(
        F.min("sample_date").alias("first_date"), F.max("sample_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_samples"))
    reg = first_registration(stations, attrs=("label", "coord_x", "coord_y", "srid")) \
        .withColumnRenamed("station_code", "site_code").withColumnRenamed("station_id", "site_id")
    return span.join(reg, "site_code", "left").select(
        "site_code", "site_id", trim_ws("label").alias("label"), "coord_x", "coord_y", "srid",
        "first_date", "last_date", "n_samples")


def ban_days(bans: DataFrame, stations: DataFrame) -> DataFrame:
    """Bans with their length and the part inside that year's season."""
    b = bans.distinct()
    start, end = season_bounds(F.year("ban_start"))
    length = F.when(F.col("ban_start").isNotNull() & F.col("ban_end").isNotNull(),
                    F.datediff("ban_end", "ban_start"))
    out = b.join(site_ids(stations), "site_code", "left")
    return out.select("site_id", "site_code", "ban_start", "ban_end",
                      length.cast("int").alias("ban_days"),
                      overlap_days("ban_start", "ban_end", start, end).cast("int")
                      .alias("season_days"),
                      F.lit(DAY_UNIT).alias("unit_code"), "ban_type", "comment")


def alert_summary(analyses: DataFrame) -> DataFrame:
    """Samples, toxin detections and the two alert levels per site and year."""
    rows = analyses.distinct()
    alert2 = None
    for toxin, limit in ALERT2_LIMITS.items():
        term = above(toxin, limit)
        alert2 = term if alert2 is None else alert2 | term
    detected = None
    for toxin in TOXINS:
        term = above(toxin, 0.0)
        detected = term if detected is None else detected | term
    return rows.groupBy("site_code", F.year("sample_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(above("toxigenic_biovolume", ALERT1_BIOVOLUME)).alias("n_alert1"),
        F.count_if(alert2).alias("n_alert2"),
        F.count_if(detected).alias("n_toxin_detected"),
        F.max("sample_date").alias("last_date"))


def exceedances(analyses: DataFrame) -> DataFrame:
    """Days each sample keeps the site above the cell-count limit within the season."""
    text = strip_ws("cell_count")
    count = F.when(text.startswith("<"), F.lit(0).cast("long")).otherwise(parse_integer(text))
    rows = analyses.distinct().withColumn("_count", count).filter(F.col("_count").isNotNull())
    rows = rows.withColumn("year", F.year("sample_date"))
    start, end = season_bounds(F.col("year"))
    out = exceedance_days(rows, ["site_code", "year"], "sample_date", "_count", CELL_LIMIT,
                          start, end)
    return out.select("site_code", "sample_date", "sample_code",
                      F.col("_count").alias("cell_count"), "next_date", "exceedance_days")


def other_flora(analyses: DataFrame) -> DataFrame:
    """Estimated non-cyanobacteria cells: ``(100 - colonies%) / 100 * cells``.

    The formula is the delivered one, kept as is (it scales a cell count by a
    share of colonies); shares above 100 give negative values and are kept.
    """
    rows = analyses.distinct().select(
        "site_code", "sample_date", "sample_code",
        parse_number("colonies_pct").alias("colonies_pct"),
        parse_number("cell_count").alias("cell_count"))
    rows = rows.filter(F.col("colonies_pct").isNotNull() & F.col("cell_count").isNotNull())
    return rows.withColumn("other_flora",
                           derive_ratio("colonies_pct", "cell_count").cast("long"))


def water_load(analyses: DataFrame, stations: DataFrame, stored_through: str | None = "2019-12-31"
               ) -> DataFrame:
    """Analysis facts dated strictly after the stored mark.

    An empty target (``stored_through`` None) starts at 15 June of the first
    delivered year minus one day.
    """
    if stored_through is None:
        first_year = analyses.agg(F.min(F.year("sample_date"))).scalar()
        mark = F.date_sub(F.make_date(first_year, F.lit(6), F.lit(15)), 1)
    else:
        mark = F.lit(stored_through).cast("date")
    fresh = analyses.filter(F.col("sample_date") > mark)
    return analysis_fact(fresh, stations)


def run_analysis_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analysis_fact(t.bathing_analyses, t.stations)


def run_season_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return season_fact(t.bathing_analyses, t.stations)


def run_site_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return site_list(t.bathing_analyses, t.stations)


def run_ban_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ban_days(t.bathing_bans, t.stations)


def run_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_summary(Tables(spark, tables_dir).bathing_analyses)


def run_exceedance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exceedances(Tables(spark, tables_dir).bathing_analyses)


def run_other_flora(spark: SparkSession, tables_dir: str) -> DataFrame:
    return other_flora(Tables(spark, tables_dir).bathing_analyses)


def run_water_load(spark: SparkSession, tables_dir: str,
                   stored_through: str | None = "2019-12-31") -> DataFrame:
    t = Tables(spark, tables_dir)
    return water_load(t.bathing_analyses, t.stations, stored_through)


# Reference SQL (DuckDB, over views named after the tables).  RE2's \s is ASCII
# only, so the Unicode white-space set is spelled out.
_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _num(c: str) -> str:
    return "TRY_CAST(replace(regexp_replace(" + c + ", '" + _WS + "', '', 'g'), ',', '.') AS DOUBLE)"


_SITE = """site AS (SELECT station_code, station_id FROM stations
         QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY station_id) = 1)"""

# One censored result per distinct sample row and series.
ANALYSIS_FACT_SQL = """
WITH """ + _SITE + """,
u AS (SELECT * FROM (SELECT DISTINCT * FROM bathing_analyses)
      UNPIVOT INCLUDE NULLS (cell FOR series IN (colonies_pct, cell_count, toxigenic_cells,
        toxigenic_biovolume, microcystins, anatoxin, cylindrospermopsin, saxitoxin))),
p AS (SELECT *, regexp_replace(cell, '^""" + _WS + "+|" + _WS + """+$', '', 'g') AS raw FROM u),
r AS (SELECT *, CASE WHEN raw IS NULL THEN '0' WHEN raw = '<100' THEN '9'
                     WHEN raw = 'N.D.' THEN '2' WHEN starts_with(raw, '<') THEN '10'
                     ELSE '1' END AS remark_code FROM p)
SELECT site.station_id AS site_id, r.site_code, r.sample_date,
       coalesce(r.sample_code, r.site_code || strftime(r.sample_date, '%Y%m%d')) AS sample_code,
       r.series, r.remark_code,
       CASE WHEN remark_code IN ('9', '2', '10') THEN 0.0 WHEN remark_code = '0' THEN NULL
            ELSE """ + _num("raw") + """ END AS result,
       CASE WHEN remark_code IN ('9', '10') THEN """ + _num("substr(raw, 2)") + """
       END AS loq,
       '0000000024' AS network_code
FROM r LEFT JOIN site ON site.station_code = r.site_code
"""

# Season rows per site and year with samples.
SEASON_FACT_SQL = """
WITH """ + _SITE + """,
sy AS (SELECT DISTINCT site_code, year(sample_date) AS year FROM bathing_analyses)
SELECT site.station_id AS site_id, site_code, CAST(year AS INTEGER) AS year,
       make_date(year, 6, 15) AS season_start, make_date(year, 9, 15) AS season_end,
       CAST(make_date(year, 9, 15) - make_date(year, 6, 15) AS INTEGER) AS season_days,
       '0000000024' AS network_code, '61' AS unit_code
FROM sy LEFT JOIN site ON site.station_code = sy.site_code
"""

# Sampled sites with registered attributes and sampling span.
SITE_LIST_SQL = """
WITH reg AS (SELECT * FROM stations
         QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY station_id) = 1),
span AS (SELECT site_code, min(sample_date) AS first_date, max(sample_date) AS last_date,
                count(*) AS n_samples FROM (SELECT DISTINCT * FROM bathing_analyses) GROUP BY 1)
SELECT span.site_code, reg.station_id AS site_id,
       regexp_replace(reg.label, '^""" + _WS + "+|" + _WS + """+$', '', 'g') AS label,
       reg.coord_x, reg.coord_y, reg.srid, first_date, last_date, n_samples
FROM span LEFT JOIN reg ON reg.station_code = span.site_code
"""

# Bans with their length and the part inside that year's season.
BAN_DAYS_SQL = """
WITH """ + _SITE + """,
b AS (SELECT DISTINCT * FROM bathing_bans),
o AS (SELECT b.*, CAST(least(ban_end, make_date(year(ban_start), 9, 15))
                       - greatest(ban_start, make_date(year(ban_start), 6, 15)) AS INTEGER) AS ov
      FROM b)
SELECT site.station_id AS site_id, o.site_code, ban_start, ban_end,
       CAST(ban_end - ban_start AS INTEGER) AS ban_days,
       CASE WHEN ban_start IS NULL OR ban_end IS NULL OR ban_end < ban_start OR ov < 0 THEN NULL
            ELSE ov END AS season_days,
       '61' AS unit_code, ban_type, comment
FROM o LEFT JOIN site ON site.station_code = o.site_code
"""

# Samples, detections and alerts per site and year.
ALERT_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM bathing_analyses),
v AS (SELECT site_code, sample_date,
        coalesce(""" + _num("toxigenic_biovolume") + """ > 1, false) AS a1,
        coalesce(""" + _num("microcystins") + """ > 0.3, false)
        OR coalesce(""" + _num("anatoxin") + """ > 0, false)
        OR coalesce(""" + _num("cylindrospermopsin") + """ > 42, false)
        OR coalesce(""" + _num("saxitoxin") + """ > 30, false) AS a2,
        coalesce(""" + _num("microcystins") + """ > 0, false)
        OR coalesce(""" + _num("anatoxin") + """ > 0, false)
        OR coalesce(""" + _num("cylindrospermopsin") + """ > 0, false)
        OR coalesce(""" + _num("saxitoxin") + """ > 0, false) AS det
      FROM d)
SELECT site_code, CAST(year(sample_date) AS INTEGER) AS year, count(*) AS n_samples,
       count(*) FILTER (WHERE a1) AS n_alert1, count(*) FILTER (WHERE a2) AS n_alert2,
       count(*) FILTER (WHERE det) AS n_toxin_detected, max(sample_date) AS last_date
FROM v GROUP BY 1, 2
"""

# Non-cyanobacteria cells, rounded half to even.
OTHER_FLORA_SQL = """
WITH d AS (SELECT DISTINCT * FROM bathing_analyses),
v AS (SELECT site_code, sample_date, sample_code,
             """ + _num("colonies_pct") + """ AS colonies_pct,
             """ + _num("cell_count") + """ AS cell_count FROM d)
SELECT *, CAST(round_even((100 - colonies_pct) / 100 * cell_count, 0) AS BIGINT) AS other_flora
FROM v WHERE colonies_pct IS NOT NULL AND cell_count IS NOT NULL
"""

# Days above 100,000 cells per sample within the season.
EXCEEDANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM bathing_analyses),
c AS (SELECT *, regexp_replace(cell_count, '""" + _WS + """', '', 'g') AS t FROM d),
v AS (SELECT site_code, sample_date, sample_code,
             CASE WHEN starts_with(t, '<') THEN 0 ELSE TRY_CAST(t AS BIGINT) END AS cnt,
             year(sample_date) AS y FROM c),
k AS (SELECT * FROM v WHERE cnt IS NOT NULL),
n AS (SELECT k.*, coalesce((SELECT min(k2.sample_date) FROM k k2 WHERE k2.site_code = k.site_code
                             AND year(k2.sample_date) = k.y AND k2.sample_date > k.sample_date),
                            make_date(k.y, 9, 15)) AS next_date FROM k),
e AS (SELECT *, CAST(least(next_date, make_date(y, 9, 15))
                     - greatest(sample_date, make_date(y, 6, 15)) AS INTEGER) AS span FROM n)
SELECT site_code, sample_date, sample_code, cnt AS cell_count, next_date,
       CASE WHEN cnt <= 100000 THEN 0 WHEN span < 0 THEN NULL ELSE span END AS exceedance_days
FROM e
"""
