"""State of the waters of each territory, from the assessments of rivers, groundwater and fish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.projection import with_lambert93
from limnos.operators.joins import first_registration
from limnos.operators.spatial import spatial_join
from limnos.plans import fish, hydrobiology, nitrate
from limnos.sources.tables import Tables

#: Worst biological class, and the classes of the fish index, that count as good state.
WORST_GOOD_CLASS = 2
GOOD_FISH_CLASSES = ("Très bon", "Bon")


def site_assessments(bio: DataFrame, bands: DataFrame, lab: DataFrame, operations: DataFrame, stations: DataFrame,
                     territories: DataFrame) -> DataFrame:
    """``station_code``, ``year``, ``topic`` and ``good``: one row for each site and year that a topic assessed."""
    year = F.col("year").cast("int").alias("year")
    topic = lambda rows, code, name, good: rows.select(
        F.col(code).alias("station_code"), year, F.lit(name).alias("topic"), F.coalesce(good, F.lit(False)).alias("good"))
    classes = fish.station_year_series(operations, bands).where("series = 'ClasseIPR' AND result IS NOT NULL")
    biology = hydrobiology.overall_class(hydrobiology.classed_rows(bio, bands))
    return (topic(biology, "station_code", "biology", F.col("overall_class_id") <= WORST_GOOD_CLASS)
            .union(topic(nitrate.annual_stats(nitrate.in_region_rows(lab, stations, territories)), "station_code", "nitrates",
                         F.col("mean_value") < nitrate.GOOD_STATUS_LIMIT))
            .union(topic(classes, "sta_code", "fish", F.col("result").isin(*GOOD_FISH_CLASSES))))


def territory_counts(assessments: DataFrame, stations: DataFrame, territories: DataFrame) -> DataFrame:
    """Assessed sites and those in good state by territory, year and topic.

    A site counts in every territory that holds the point of its oldest registration, and nowhere without one.
    """
    points = with_lambert93(first_registration(stations, attrs=("coord_x", "coord_y", "srid")), "coord_x", "coord_y", "srid")
    within = spatial_join(points.select("station_code", "x_l93", "y_l93"), territories, "x_l93", "y_l93", ["station_code"])
    counted = assessments.join(within, "station_code").groupBy(
        "territory_id", "territory_type", "territory_code", "year", "topic").agg(
        F.count(F.lit(1)).alias("n_assessed"), F.count_if("good").alias("n_good"))
    return counted.withColumn("good_share", F.col("n_good") / F.col("n_assessed"))


def run_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly state of water in every territory."""
    t = Tables(spark, tables_dir)
    assessed = site_assessments(t.bio_results, t.quality_bands, t.lab_results, t.fish_operations, t.stations, t.territories)
    return territory_counts(assessed, t.stations, t.territories)
