"""Loads from landed service pages, layer files, bulletins and inventory sheets."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.projection import with_lambert93
from limnos.functions.scalars import null_sentinel, trim_ws
from limnos.operators.spatial import spatial_join
from limnos.sources.geojson import read_layers
from limnos.sources.service_pages import audit_requests, page_rows
from limnos.sources.tables import Tables

#: Headers of the inventory sheets: measure, number of inventories and year.
INVENTORY_COLUMN = re.compile(r"(CUMUL|MAX)_(\d+)INV_(\d{4})")


def withdrawals(pages: DataFrame, departments: Sequence[str] | None = None,
                first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Yearly volumes of water abstraction works, with each work's name and place.

    Without ``departments`` or years all are taken.  Works without a volume in that span have one
    row with null year and volume.
    """
    works = page_rows(pages, "works", distinct=True)
    volumes = page_rows(pages, "volumes", distinct=True).drop("code_departement")
    if departments is not None:
        works = works.where(F.col("code_departement").isin(*departments))
    if first_year is not None:
        volumes = volumes.where(F.col("annee") >= first_year)
    if last_year is not None:
        volumes = volumes.where(F.col("annee") <= last_year)
    return works.join(volumes, "code_ouvrage", "left")


def territory_volumes(pages: DataFrame, territories: DataFrame) -> DataFrame:
    """Water abstracted each year in every territory, by use, and the number of works behind it.

    Works that lie in no territory, have no point or aren't listed are summed up in rows without a
    territory, so the volumes of any one level of territories and of these rows add up to the whole.
    A volume is null where none was reported.
    """
    points = page_rows(pages, "works", distinct=True).where("longitude IS NOT NULL AND latitude IS NOT NULL").groupBy(
        "code_ouvrage").agg(F.min(F.struct("longitude", "latitude")).alias("_p"))
    points = with_lambert93(points.select("code_ouvrage", "_p.*", F.lit(4326).alias("srid")), "longitude", "latitude", "srid")
    within = spatial_join(points.select("code_ouvrage", "x_l93", "y_l93"), territories, "x_l93", "y_l93", ["code_ouvrage"])
    # one row for each work, year and use before they are repeated for each territory
    volumes = page_rows(pages, "volumes", distinct=True).groupBy(
        "code_ouvrage", F.col("annee").alias("year"), F.col("code_usage").alias("use_code")).agg(F.sum("volume").alias("volume"))
    return volumes.join(within, "code_ouvrage", "left").groupBy(
        "territory_id", "territory_type", "territory_code", "year", "use_code").agg(
        F.sum("volume").alias("volume_m3"), F.count("code_ouvrage").alias("n_works"))


def bulletin_ratings(bulletins: DataFrame, stations: DataFrame) -> DataFrame:
    """Expert level and trend ratings of each borehole, one row a month, keyed to its last day.

    Where a month comes in the history and in its own bulletin, the bulletin counts.  Boreholes
    that the register lacks have a null ``station_code``.
    """
    ratings = bulletins.where("num_bss IS NOT NULL AND periode IS NOT NULL").groupBy(
        F.replace("num_bss", F.lit("-"), F.lit("")).alias("num_bss"), F.last_day("periode").alias("month_end")).agg(
        # a rated row goes before an empty one
        F.min(F.struct("historique", F.isnull("niveau"), F.isnull("evolution"), "niveau", "evolution")).alias("_r"))
    boreholes = stations.where("station_kind = 'piezometer'").groupBy(
        F.substring("station_code", 1, 10).alias("num_bss")).agg(F.min("station_code").alias("station_code"))
    return ratings.join(boreholes, "num_bss", "left").select(
        "num_bss", "station_code", "month_end", F.col("_r.niveau").alias("level_rating"),
        F.col("_r.evolution").alias("trend_rating"), F.col("_r.historique").alias("historical"))


def inventory_years(sheets: DataFrame) -> DataFrame:
    """Stranded area of each site by year and number of inventories.

    Sandy sites have a ``total_area`` and its mean per inventory, mudflats a ``max_area``.  Years
    without a survey have no row; those surveyed but not measured have one without areas.
    """
    cells: dict[tuple[int, int], dict[str, str]] = {}
    for column in sheets.columns:
        if found := INVENTORY_COLUMN.fullmatch(column):
            cells.setdefault((int(found[3]), int(found[2])), {})[found[1]] = column
    area = lambda own, measure: F.col(own[measure]) if measure in own else F.lit(None).cast("double")
    rows = F.array(*[F.struct(F.lit(year).alias("year"), F.lit(count).alias("inventories"),
                              area(own, "CUMUL").alias("total_area"), area(own, "MAX").alias("max_area"))
                     for (year, count), own in sorted(cells.items())])
    long = sheets.distinct().select(trim_ws("nom_site").alias("site_name"), "num_geo", "nature_site", F.inline(rows))
    return (long.where("total_area IS NOT NULL OR max_area IS NOT NULL")
            .withColumns({name: null_sentinel(name) for name in ("total_area", "max_area")})
            .withColumn("mean_area", F.col("total_area") / F.col("inventories")))


def run_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of every request to the web services."""
    return audit_requests(Tables(spark, tables_dir).service_pages)


def run_level_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groundwater levels from all landed pages of their service."""
    return page_rows(Tables(spark, tables_dir).service_pages, "levels")


def run_nitrate_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nitrate results of all batches of boreholes, which overlap, each once."""
    return page_rows(Tables(spark, tables_dir).service_pages, "nitrates", distinct=True)


def run_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works and yearly volumes of all departments."""
    return withdrawals(Tables(spark, tables_dir).service_pages)


def run_territory_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly volumes of all territories and uses."""
    t = Tables(spark, tables_dir)
    return territory_volumes(t.service_pages, t.territories)


def run_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territories of all delivered layer files."""
    return read_layers(Tables(spark, tables_dir).delivery_files)


def run_bulletin_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of all boreholes and months."""
    t = Tables(spark, tables_dir)
    return bulletin_ratings(t.level_bulletins, t.stations)


def run_inventory_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly inventories of all sandy sites and mudflats."""
    return inventory_years(Tables(spark, tables_dir).algae_inventories)
