"""Fish: electrofishing operations and catches turned into abundance classes, index
classes, a species atlas, population structure and index series per territory.

Operation points are stored in their own coordinate system (EPSG 2154, 4326,
27572, or unsupported) and reprojected per row to Lambert-93 before locating.
Stations are located once; facts join the per-station territory bridge by code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.classify import classify_breaks, classify_ladder
from limnos.functions.projection import with_lambert93
from limnos.functions.scalars import format_number
from limnos.operators.joins import first_registration
from limnos.operators.spatial import spatial_join
from limnos.operators.timeseries import biennial_mean
from limnos.sources.tables import Tables

METRICS = ("ner", "nel", "nte", "dit", "dio", "dii", "dti")
# Metric classes, best to worst, right-closed bins on the metric value (breaks / 7).
METRIC_BREAKS = tuple(b / 7 for b in (-99, 5, 16, 25, 36, 1e6))
METRIC_LABELS = ("Très bon", "Bon", "Médiocre", "Mauvais", "Très mauvais")
# The band table names the best fish-index class 'Excellent'; published as 'Très bon'.
IPR_RELABEL = {"Excellent": "Très bon"}
# Catch code used for the species the species list names VAR.
CATCH_CODE_ALIASES = {"VAN": "VAR"}
TERRITORY_ATTRS = ("territory_id", "territory_type", "territory_code")


def operation_year(ops: DataFrame) -> Column:
    return F.coalesce(F.col("annee"), F.year("ope_date"))


def catch_totals(catches: DataFrame) -> DataFrame:
    """Total count, highest pass and lot count per operation and species."""
    return catches.distinct().groupBy("ope_id", F.col("esp_code_alternatif").alias("species_code")) \
        .agg(F.sum("lop_effectif").cast("long").alias("effectif"),
             F.max("pas_numero").alias("max_pass"), F.count(F.lit(1)).alias("n_lots"))


def operation_points(ops: DataFrame) -> DataFrame:
    """Each operation point in Lambert-93 (null when its system is unsupported)."""
    return with_lambert93(ops.select("ope_id", "typ_code_epsg", "pop_coordonnees_x",
                                     "pop_coordonnees_y"),
                          "pop_coordonnees_x", "pop_coordonnees_y", "typ_code_epsg").select(
        "ope_id", "typ_code_epsg", "x_l93", "y_l93")


def points_in_region(ops: DataFrame, territories: DataFrame) -> DataFrame:
    """Operations whose point is inside or on the edge of a departement."""
    pts = with_lambert93(ops.select("ope_id", "sta_code", "pop_coordonnees_x",
                                    "pop_coordonnees_y", "typ_code_epsg"),
                         "pop_coordonnees_x", "pop_coordonnees_y", "typ_code_epsg")
    deps = territories.filter(F.col("territory_type") == "departement")
    return spatial_join(pts, deps, "x_l93", "y_l93", ["ope_id"],
                        attrs=("territory_id", "territory_code")).select(
        "ope_id", "sta_code", "territory_code")


def fish_stations(stations: DataFrame) -> DataFrame:
    """Oldest registration of each fish station with its Lambert-93 point and river type."""
    s = first_registration(stations, kind="fish", attrs=("coord_x", "coord_y", "srid",
                                                         "river_type"))
    return with_lambert93(s, "coord_x", "coord_y", "srid").select(
        F.col("station_code").alias("sta_code"), "river_type", "x_l93", "y_l93")


def station_territories(stations: DataFrame, territories: DataFrame, how: str) -> DataFrame:
    """Fish station codes with each containing territory (left keeps unlocated ones)."""
    pts = fish_stations(stations).select("sta_code", "x_l93", "y_l93")
    return spatial_join(pts, territories, "x_l93", "y_l93", ["sta_code"],
                        attrs=TERRITORY_ATTRS, how=how).select(
        "sta_code", "territory_type", "territory_code")


def abundance_classes(catches: DataFrame, ops: DataFrame, species: DataFrame,
                      stations: DataFrame) -> DataFrame:
    """Observed abundance class of each catch beside the class expected for the river type."""
    totals = catch_totals(catches)
    t = totals.join(ops.select("ope_id", "sta_code"), "ope_id", "left")
    t = t.join(fish_stations(stations).select("sta_code", "river_type"), "sta_code", "left")
    sp = F.broadcast(species.select("species_code", "inf1", "inf2", "inf3", "inf4", "inf5",
                                    "expected"))
    t = t.join(sp, "species_code", "left")
    cls = classify_ladder("effectif", ["inf1", "inf2", "inf3", "inf4", "inf5"])
    match = F.filter("expected", lambda e: e["river_type"] == F.col("river_type"))
    exp = F.try_element_at(match, F.lit(1))["abundance"]
    exp = F.when(exp == "0,5", F.lit("P")).otherwise(exp)
    return t.select("ope_id", "sta_code", "species_code", "effectif", "river_type",
                    cls.alias("abundance_class"), exp.alias("expected_class"))


def _ipr_bands(bands: DataFrame) -> DataFrame:
    b = bands.filter((F.col("param_code") == "IPR") & F.col("altitude_max").isNull())
    label = F.col("class_label")
    for src, dst in IPR_RELABEL.items():
        label = F.when(label == src, F.lit(dst)).otherwise(label)
    return F.broadcast(b.select(F.col("param_code").alias("_bk"), "lower_bound", "upper_bound",
                                label.alias("_ipr_label")))


def _with_ipr_class(df: DataFrame, bands: DataFrame, value: str, is_ipr: Column) -> DataFrame:
    """Attach the IPR band label where ``is_ipr``: ``lower < value <= upper``.

    The equi-key (``'IPR'`` on index rows, null otherwise) makes this a broadcast
    hash join instead of a nested loop.
    """
    b = _ipr_bands(bands)
    d = df.withColumn("_k", F.when(is_ipr, F.lit("IPR")))
    cond = (d["_k"] == b["_bk"]) & (b["lower_bound"] < d[value]) & (d[value] <= b["upper_bound"])
    return d.join(b, cond, "left").drop("_k", "_bk", "lower_bound", "upper_bound")


def index_classes(ops: DataFrame, bands: DataFrame) -> DataFrame:
    """Fish index and seven metrics per scored operation, each with its class."""
    scored = ops.filter(F.col("ipr").isNotNull())
    long = scored.select("ope_id", "sta_code", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("ipr", *METRICS)])).alias("_m")).select("ope_id", "sta_code", "_m.*")
    long = long.filter(F.col("value").isNotNull())
    j = _with_ipr_class(long, bands, "value", F.col("metric") == "ipr")
    metric_cls = classify_breaks("value", METRIC_BREAKS, METRIC_LABELS, right_closed=True)
    return j.select("ope_id", "sta_code", "metric", "value",
                    F.when(F.col("metric") == "ipr", F.col("_ipr_label"))
                    .otherwise(metric_cls).alias("class_label"))


def survey_prepare(catches: DataFrame, ops: DataFrame, species: DataFrame, stations: DataFrame,
                   territories: DataFrame) -> DataFrame:
    """Abundance classes of operations located inside the region."""
    inside = points_in_region(ops, territories).select("ope_id").distinct()
    return abundance_classes(catches, ops, species, stations).join(inside, "ope_id", "left_semi")


def station_year_series(ops: DataFrame, bands: DataFrame) -> DataFrame:
    """Index and metric means per station and year with their classes, as text."""
    scored = ops.filter(F.col("ipr").isNotNull()).withColumn("year", operation_year(ops))
    means = scored.groupBy("sta_code", "year").agg(
        F.avg("ipr").alias("ipr"), *[F.avg(m).alias(m) for m in METRICS])
    long = means.select("sta_code", "year", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ("ipr", *METRICS)])).alias("_m")).select("sta_code", "year", "_m.*") \
        .filter(F.col("value").isNotNull())
    j = _with_ipr_class(long, bands, "value", F.col("metric") == "ipr")
    metric_cls = classify_breaks("value", METRIC_BREAKS, METRIC_LABELS, right_closed=True)
    is_ipr = F.col("metric") == "ipr"
    return j.select("sta_code", "year", F.explode(F.array(
        F.struct(F.when(is_ipr, F.lit("Note IPR"))
                 .otherwise(F.concat(F.lit("valeur_"), F.col("metric"))).alias("series"),
                 format_number("value").alias("result")),
        F.struct(F.when(is_ipr, F.lit("ClasseIPR"))
                 .otherwise(F.concat(F.lit("classe_"), F.col("metric"))).alias("series"),
                 F.when(is_ipr, F.col("_ipr_label")).otherwise(metric_cls).alias("result")),
    )).alias("_s")).select("sta_code", "year", "_s.series", "_s.result")


def indicator_load(ops: DataFrame, stations: DataFrame, territories: DataFrame,
                   bands: DataFrame) -> DataFrame:
    """Index series per station and year, repeated per containing territory."""
    series = station_year_series(ops, bands)
    terr = station_territories(stations, territories, how="left")
    out = series.join(terr, "sta_code", "left")
    return out.select("territory_type", "territory_code", "sta_code", "year", "series", "result")


def atlas(catches: DataFrame, ops: DataFrame, species: DataFrame, stations: DataFrame,
          territories: DataFrame) -> DataFrame:
    """Total catch per operation and species with names and status, per territory."""
    code = F.col("esp_code_alternatif")
    for src, dst in CATCH_CODE_ALIASES.items():
        code = F.when(code == src, F.lit(dst)).otherwise(code)
    c = catches.distinct().withColumn("species_code", code)
    totals = c.groupBy("ope_id", "species_code").agg(
        F.sum("lop_effectif").cast("long").alias("effectif"))
    o = ops.select("ope_id", "sta_code", operation_year(ops).alias("year"))
    t = totals.join(o, "ope_id", "left")
    sp = F.broadcast(species.select("species_code", "taxref_id", "latin_name", "common_name",
                                    "red_list_regional"))
    t = t.join(sp, "species_code", "left")
    t = t.join(station_territories(stations, territories, how="left"), "sta_code", "left")
    return t.select("ope_id", "sta_code", "year", "species_code", "effectif", "taxref_id",
                    "latin_name", "common_name", "red_list_regional", "territory_type",
                    "territory_code")


def population_structure(catches: DataFrame, ops: DataFrame, species: DataFrame,
                         stations: DataFrame, territories: DataFrame) -> DataFrame:
    """Abundance classes of station-years with a scored index, per containing territory."""
    ab = abundance_classes(catches, ops, species, stations)
    years = ops.select("ope_id", operation_year(ops).alias("year"))
    ab = ab.join(years, "ope_id", "left")
    scored = ops.filter(F.col("ipr").isNotNull()).select(
        "sta_code", operation_year(ops).alias("year")).distinct()
    ab = ab.join(scored, ["sta_code", "year"], "left_semi")
    terr = station_territories(stations, territories, how="inner")
    out = ab.join(terr, "sta_code", "inner")
    return out.select("territory_type", "territory_code", "ope_id", "sta_code", "year",
                      "species_code", "effectif", "river_type", "abundance_class",
                      "expected_class")


def biennial_series(indicators: DataFrame) -> DataFrame:
    """Two-year means of the value series (class series skipped)."""
    values = indicators.filter((F.col("series") == "Note IPR")
                               | F.col("series").startswith("valeur_")) \
        .withColumn("value", F.col("result").try_cast("double"))
    out = biennial_mean(values, ["territory_type", "territory_code", "sta_code", "series"],
                        "year", "value")
    return out.select("territory_type", "territory_code", "sta_code", "series", "period",
                      "result")


def run_catch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catch_totals(Tables(spark, tables_dir).fish_catches)


def run_point_reprojection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operation_points(Tables(spark, tables_dir).fish_operations)


def run_points_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return points_in_region(t.fish_operations, t.territories)


def run_abundance_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return abundance_classes(t.fish_catches, t.fish_operations, t.fish_species, t.stations)


def run_index_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return index_classes(t.fish_operations, t.quality_bands)


def run_survey_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return survey_prepare(t.fish_catches, t.fish_operations, t.fish_species, t.stations,
                          t.territories)


def run_indicator_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return indicator_load(t.fish_operations, t.stations, t.territories, t.quality_bands)


def run_atlas(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return atlas(t.fish_catches, t.fish_operations, t.fish_species, t.stations, t.territories)


def run_population_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return population_structure(t.fish_catches, t.fish_operations, t.fish_species, t.stations,
                                t.territories)


def run_biennial_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return biennial_series(indicator_load(t.fish_operations, t.stations, t.territories,
                                          t.quality_bands))


# Reference SQL (DuckDB, over views named after the tables).

# Totals per operation and species.
CATCH_TOTALS_SQL = """
SELECT ope_id, esp_code_alternatif AS species_code, CAST(sum(lop_effectif) AS BIGINT) AS effectif,
       max(pas_numero) AS max_pass, count(*) AS n_lots
FROM (SELECT DISTINCT * FROM fish_catches) GROUP BY 1, 2
"""

# Index and metrics per scored operation, with their classes.
INDEX_CLASSES_SQL = """
WITH l AS (
  SELECT ope_id, sta_code, metric, value FROM (
    SELECT ope_id, sta_code, ipr, ner, nel, nte, dit, dio, dii, dti FROM fish_operations
    WHERE ipr IS NOT NULL)
  UNPIVOT (value FOR metric IN (ipr, ner, nel, nte, dit, dio, dii, dti))),
b AS (SELECT lower_bound, upper_bound,
             CASE WHEN class_label = 'Excellent' THEN 'Très bon' ELSE class_label END AS lbl
      FROM quality_bands WHERE param_code = 'IPR' AND altitude_max IS NULL)
SELECT ope_id, sta_code, metric, value,
       CASE WHEN metric = 'ipr' THEN (SELECT any_value(lbl) FROM b
                                      WHERE b.lower_bound < value AND value <= b.upper_bound)
            WHEN value > -99/7 AND value <= 5/7 THEN 'Très bon'
            WHEN value > 5/7 AND value <= 16/7 THEN 'Bon'
            WHEN value > 16/7 AND value <= 25/7 THEN 'Médiocre'
            WHEN value > 25/7 AND value <= 36/7 THEN 'Mauvais'
            WHEN value > 36/7 AND value <= 1e6/7 THEN 'Très mauvais' END AS class_label
FROM l
"""

# Observed and expected abundance classes per catch.
ABUNDANCE_CLASSES_SQL = """
WITH t AS (SELECT ope_id, esp_code_alternatif AS species_code,
                  CAST(sum(lop_effectif) AS BIGINT) AS effectif
           FROM (SELECT DISTINCT * FROM fish_catches) GROUP BY 1, 2),
st AS (SELECT station_code, river_type FROM stations WHERE station_kind = 'fish'
       QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY station_id) = 1),
j AS (SELECT t.*, o.sta_code, st.river_type, s.inf1, s.inf2, s.inf3, s.inf4, s.inf5, s.expected
      FROM t LEFT JOIN fish_operations o USING (ope_id)
      LEFT JOIN st ON st.station_code = o.sta_code
      LEFT JOIN fish_species s USING (species_code))
SELECT ope_id, sta_code, species_code, effectif, river_type,
       CASE WHEN effectif IS NULL OR effectif = 0 OR inf1 IS NULL THEN NULL
            WHEN effectif < inf1 THEN ''
            WHEN effectif >= inf5 THEN '5' WHEN effectif >= inf4 THEN '4'
            WHEN effectif >= inf3 THEN '3' WHEN effectif >= inf2 THEN '2' ELSE '1'
       END AS abundance_class,
       (SELECT CASE WHEN e.abundance = '0,5' THEN 'P' ELSE e.abundance END
        FROM (SELECT unnest(expected) AS e) WHERE e.river_type = j.river_type LIMIT 1)
         AS expected_class
FROM j
"""
