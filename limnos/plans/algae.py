"""Green-algae strandings: the monthly stranding sheet reshaped into monthly,
seasonal, annual and interannual indicator series, plus site flags and a map extract.

The sheet has one row per site and one ``sf_<yyyy>_<mm>`` column per surveyed
month (stranded hectares; 0 none, ``-999`` not measured, null not surveyed).
Column names are parsed while the plan is built, so the unpivot is a single
``explode`` of literal (year, month, value) structs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.scalars import trim_ws, yes_no
from limnos.operators.aggregates import mean_per_year, season_rollup
from limnos.operators.joins import first_registration
from limnos.operators.timeseries import expanding_mean, partition_extremes
from limnos.plans.sites import territory_bridge
from limnos.sources.tables import Tables

MONTH_COLUMN = re.compile(r"^sf_(\d{4})_(\d{2})$", re.IGNORECASE)
NOT_MEASURED = -999.0

# Seasons: name -> months (None = every surveyed month, April to October).
SEASONS = {"avril-octobre": None, "avril-mai": (4, 5), "aout-septembre": (8, 9)}
# Season wording inside published series labels.
SEASON_LABELS = {"avril-octobre": "avril octobre", "avril-mai": "avril mai",
                 "aout-septembre": "août septembre"}
# Statistic wording inside published series labels.
STAT_LABELS = {"total": "cumulée", "mean": "moyenne", "max": "maximale"}
SITE_KEYS = ("num_geo", "site_name")


def month_columns(sheet: DataFrame) -> list[tuple[str, int, int]]:
    """(column, year, month) for every monthly column of the sheet."""
    out = []
    for c in sheet.columns:
        m = MONTH_COLUMN.match(c)
        if m:
            out.append((c, int(m.group(1)), int(m.group(2))))
    return out


def monthly_cells(sheet: DataFrame) -> DataFrame:
    """One row per surveyed cell of the distinct sheet rows; ``-999`` becomes null."""
    cols = month_columns(sheet)
    rows = sheet.distinct()
    cells = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"),
                               F.col(c).cast("double").alias("v")) for c, y, m in cols])
    long = rows.select(trim_ws("nom_du_site").alias("site_name"), "num_geo",
                       F.explode(cells).alias("_c"))
    long = long.filter(F.col("_c.v").isNotNull())
    return long.select("num_geo", "site_name", F.col("_c.year").alias("year"),
                       F.col("_c.month").alias("month"),
                       F.when(F.col("_c.v") == NOT_MEASURED, F.lit(None).cast("double"))
                       .otherwise(F.col("_c.v")).alias("area"))


def rollup(cells: DataFrame) -> DataFrame:
    """Count, total, max and mean per site, year and season, all seasons in one pass."""
    out = season_rollup(cells, [*SITE_KEYS, "year"], "month", "area", SEASONS)
    return out.select(*SITE_KEYS, "year", "season", "n_months", "total_area", "max_area",
                      "mean_area")


def expanding(roll: DataFrame) -> DataFrame:
    """Interannual running means per site and season, with the period covered."""
    keys = [*SITE_KEYS, "season"]
    run = expanding_mean(roll, keys, "year", {"run_total": "total_area", "run_mean": "mean_area",
                                              "run_max": "max_area"})
    run = partition_extremes(run, keys, {"first_year": F.min("year"),
                                         "max_months": F.max("n_months")})
    return run.select(*SITE_KEYS, "season", "year",
                      F.concat(F.col("first_year").cast("string"), F.lit("-"),
                               F.col("year").cast("string")).alias("period"),
                      "run_total", "run_mean", "run_max", "first_year", "max_months")


def _label(stat: str, grain: str) -> F.Column:
    season = F.col("season")
    label = F.lit(None).cast("string")
    for key, text in SEASON_LABELS.items():
        label = F.when(season == key, F.lit(text)).otherwise(label)
    return F.concat(F.lit(f"Surface {STAT_LABELS[stat]} {grain} ("), label, F.lit(" - "),
                    F.col("max_months").cast("string"), F.lit("_inv)"))


def indicator_series(cells: DataFrame, roll: DataFrame, exp: DataFrame) -> DataFrame:
    """Monthly, annual and interannual series with labels and periods.

    Rows sharing site, series and period keep the largest result.
    """
    monthly = cells.filter(F.col("area").isNotNull()).select(
        *SITE_KEYS, F.lit("Surface").alias("series"),
        F.format_string("%04d_%02d", F.col("year"), F.col("month")).alias("period"),
        F.col("area").alias("result"))
    n_inv = exp.select(*SITE_KEYS, "season", "max_months").distinct()
    roll_n = _null_safe_join(roll, n_inv, [*SITE_KEYS, "season"])
    annual_stats = {"total": F.col("total_area"),
                    "mean": F.col("mean_area"),
                    "max": F.col("max_area")}
    annual = roll_n.select(*SITE_KEYS, F.explode(F.array(*[
        F.struct(_label(stat, "annuelle").alias("series"), expr.alias("result"))
        for stat, expr in annual_stats.items()])).alias("_s"), "year")
    annual = annual.select(*SITE_KEYS, "_s.series", F.col("year").cast("string").alias("period"),
                           "_s.result").filter(F.col("result").isNotNull())
    inter_stats = {"total": "run_total", "mean": "run_mean", "max": "run_max"}
    inter = exp.select(*SITE_KEYS, "period", F.explode(F.array(*[
        F.struct(_label(stat, "interannuelle").alias("series"), F.col(c).alias("result"))
        for stat, c in inter_stats.items()])).alias("_s"))
    inter = inter.select(*SITE_KEYS, "_s.series", "period", "_s.result") \
        .filter(F.col("result").isNotNull())
    union = monthly.unionByName(annual).unionByName(inter)
    return union.groupBy(*SITE_KEYS, "series", "period").agg(F.max("result").alias("result"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def site_flags(sheet: DataFrame, stations: DataFrame) -> DataFrame:
    """Regional-plan flag and stranding flag of registered algae sites on the sheet.

    Only registered sites that appear on the sheet are returned: this is an update
    of the register, never an insert.
    """
    rows = sheet.distinct()
    plav = rows.groupBy("num_geo").agg(
        F.max(yes_no("sites_plav").cast("int")).alias("_plav"))
    strand = monthly_cells(sheet).groupBy("num_geo").agg(
        F.max(F.coalesce(F.col("area") > 0, F.lit(False)).cast("int")).alias("_s"))
    flags = plav.join(strand, "num_geo", "left")
    sites = stations.filter(F.col("station_kind") == "algae").select("station_id", "station_code")
    out = sites.join(flags, sites["station_code"] == flags["num_geo"], "inner")
    return out.select("station_id", "station_code",
                      F.when(F.col("_plav") == 1, True).when(F.col("_plav") == 0, False)
                      .alias("plav"),
                      F.coalesce(F.col("_s") == 1, F.lit(False)).alias("has_stranding"))


def year_extract(roll: DataFrame, stations: DataFrame, year: int = 2019) -> DataFrame:
    """Sites with strandings in ``year`` (whole season), with registered position."""
    kept = roll.filter((F.col("season") == "avril-octobre") & (F.col("year") == year)
                       & (F.col("total_area") > 0) & F.col("num_geo").isNotNull())
    pos = first_registration(stations, attrs=("coord_x", "coord_y", "srid")) \
        .withColumnRenamed("station_code", "num_geo")
    return kept.join(pos, "num_geo", "left").select(
        "num_geo", "site_name", "total_area", "max_area", "coord_x", "coord_y", "srid")


def occurrence_years(sheet: DataFrame) -> DataFrame:
    """Years with any stranding per site, over the sheet's whole period."""
    years = sorted({y for _, y, _ in month_columns(sheet)})
    period = f"{years[0]}-{years[-1]}" if years else None
    cells = monthly_cells(sheet)
    sites = sheet.distinct().select("num_geo", trim_ws("nom_du_site").alias("site_name")) \
        .distinct()
    hits = cells.filter(F.col("area") > 0).groupBy(*SITE_KEYS).agg(
        F.count_distinct("year").alias("_n"))
    out = _null_safe_join(sites, hits, list(SITE_KEYS))
    return out.select(*SITE_KEYS, F.coalesce(F.col("_n"), F.lit(0)).cast("long")
                      .alias("n_years_with_stranding"), F.lit(period).alias("period"))


def yearly_mean(sheet: DataFrame) -> DataFrame:
    """Total stranded area over all years divided by the number of years with values."""
    return mean_per_year(monthly_cells(sheet), list(SITE_KEYS), "year", "area").select(
        *SITE_KEYS, "total_area", "n_years", "mean_per_year")


def green_algae_load(sheet: DataFrame) -> DataFrame:
    """The published indicator table of the whole stranding job."""
    cells = monthly_cells(sheet)
    roll = rollup(cells)
    return indicator_series(cells, roll, expanding(roll))


def dashboard(sheet: DataFrame, stations: DataFrame, territories: DataFrame) -> DataFrame:
    """Every indicator value with its registered site and each territory around it.

    Neither side is lost: values without a site have no site columns, and sites without values have one row.  Values
    without a code match no site and stay apart.  Sites in no territory, and values without a site, appear once.
    """
    values = green_algae_load(sheet).withColumn("unit", F.lit("ha"))
    plav = sheet.distinct().groupBy("num_geo").agg(F.max(yes_no("sites_plav").cast("int")).cast("boolean").alias("plav"))
    sites = (stations.where("station_kind = 'algae' AND station_code IS NOT NULL").groupBy("station_code")
             .agg(F.min_by(F.struct("station_id", "label", "coord_x", "coord_y", "srid"), "station_id").alias("site"))
             .select("station_code", "site.*"))
    around = (territory_bridge(sites, territories).select("station_id", "territory_id")
              .join(territories.select("territory_id", "territory_type", "territory_code", "territory_label"), "territory_id"))
    # a full join on the code alone: null equals nothing, so such values are kept as they are
    matched = values.join(sites, F.col("num_geo") == F.col("station_code"), "full").withColumn(
        "site_code", F.coalesce("num_geo", "station_code"))
    return (matched.join(plav.withColumnRenamed("num_geo", "site_code"), "site_code", "left")
            .join(around, "station_id", "left")
            .select("site_code", F.col("label").alias("site_label"), "plav", "coord_x", "coord_y", "territory_type", "territory_code",
                    "territory_label", "series", "period", "result", "unit"))


def latest_interannual(table: DataFrame) -> DataFrame:
    """Rows of the dashboard's interannual series for the latest period of each site and series."""
    rows = table.where(F.col("series").contains("interannuelle"))
    # periods are '<first year>-<last year>'
    latest = rows.groupBy("site_code", "series").agg(F.max_by("period", F.substring("period", -4, 4)).alias("period"))
    return rows.join(latest, ["site_code", "series", "period"], "left_semi")


def monthly_fact(cells: DataFrame) -> DataFrame:
    """Monthly fact keyed to the calendar (month end date and yyyyMMdd key)."""
    d = F.last_day(F.make_date("year", "month", F.lit(1)))
    return cells.select(*SITE_KEYS, d.alias("month_end"),
                        F.date_format(d, "yyyyMMdd").cast("int").alias("date_id"), "area")


def annual_fact(roll: DataFrame) -> DataFrame:
    """Annual fact keyed to 31 January of the year, the stored convention."""
    d = F.make_date("year", F.lit(1), F.lit(31))
    return roll.select(*SITE_KEYS, "season", d.alias("key_date"), "n_months", "total_area",
                       "max_area", "mean_area")


def run_monthly_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_cells(Tables(spark, tables_dir).algae_monthly)


def run_season_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup(monthly_cells(Tables(spark, tables_dir).algae_monthly))


def run_expanding_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expanding(rollup(monthly_cells(Tables(spark, tables_dir).algae_monthly)))


def run_indicator_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return green_algae_load(Tables(spark, tables_dir).algae_monthly)


def run_site_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return site_flags(t.algae_monthly, t.stations)


def run_mean_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_mean(Tables(spark, tables_dir).algae_monthly)


def run_year_extract(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    t = Tables(spark, tables_dir)
    return year_extract(rollup(monthly_cells(t.algae_monthly)), t.stations, year)


def run_occurrence_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occurrence_years(Tables(spark, tables_dir).algae_monthly)



# Reference SQL (DuckDB, over views named after the tables).
_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_CELLS = """
cells AS (
  SELECT num_geo, regexp_replace(nom_du_site, '^""" + _WS + "+|" + _WS + """+$', '', 'g')
           AS site_name,
         CAST(substr(col, 4, 4) AS INTEGER) AS year, CAST(substr(col, 9, 2) AS INTEGER) AS month,
         CASE WHEN v = -999 THEN NULL ELSE v END AS area
  FROM (UNPIVOT (SELECT DISTINCT * FROM algae_monthly) ON COLUMNS('^sf_')
        INTO NAME col VALUE v))"""

# One row per surveyed monthly cell.
MONTHLY_LONG_SQL = "WITH" + _CELLS + "\nSELECT num_geo, site_name, year, month, area FROM cells"

# Count, total, max and mean per site, year and overlapping season.
SEASON_ROLLUP_SQL = "WITH" + _CELLS + """,
tagged AS (SELECT *, 'avril-octobre' AS season FROM cells
           UNION ALL SELECT *, 'avril-mai' FROM cells WHERE month IN (4, 5)
           UNION ALL SELECT *, 'aout-septembre' FROM cells WHERE month IN (8, 9))
SELECT num_geo, site_name, year, season, count(area) AS n_months,
       coalesce(sum(area), 0.0) AS total_area, max(area) AS max_area,
       CASE WHEN count(area) > 0 THEN coalesce(sum(area), 0.0) / count(area) END AS mean_area
FROM tagged GROUP BY num_geo, site_name, year, season
"""

# Total area over all years divided by the years with values.
MEAN_PER_YEAR_SQL = "WITH" + _CELLS + """
SELECT num_geo, site_name, sum(area) AS total_area, count(DISTINCT year) AS n_years,
       sum(area) / count(DISTINCT year) AS mean_per_year
FROM cells WHERE area IS NOT NULL GROUP BY num_geo, site_name
"""

# Years with any stranding per sheet site.
OCCURRENCE_YEARS_SQL = "WITH" + _CELLS + """,
sites AS (SELECT DISTINCT num_geo,
            regexp_replace(nom_du_site, '^""" + _WS + "+|" + _WS + """+$', '', 'g') AS site_name
          FROM algae_monthly)
SELECT s.num_geo, s.site_name,
       (SELECT count(DISTINCT c.year) FROM cells c WHERE c.num_geo IS NOT DISTINCT FROM s.num_geo
          AND c.site_name = s.site_name AND c.area > 0) AS n_years_with_stranding,
       '2007-2024' AS period
FROM sites s
"""
