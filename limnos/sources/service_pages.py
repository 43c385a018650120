"""Rows of paged JSON services, read from their landed pages.

Each landed page has ``service``, ``request``, ``page`` (from 1), ``size`` (rows of a full page),
``fetched_at`` and ``body``: JSON with the ``count`` of the whole request and a ``data`` array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT = "geometry STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>"

#: Fields of the data rows of each service; a field that a page leaves out is null.
FIELDS = {
    "levels": "code_bss STRING, date_mesure DATE, timestamp_mesure BIGINT, niveau_nappe_eau DOUBLE, "
              f"profondeur_nappe DOUBLE, qualification STRING, nom_producteur STRING, {POINT}",
    "nitrates": "code_bss STRING, code_param STRING, date_debut_prelevement DATE, resultat DOUBLE, "
                "symbole_unite STRING, longitude DOUBLE, latitude DOUBLE",
    "hydrobiology": "code_station_hydrobio STRING, date_prelevement DATE, code_indice STRING, "
                    "libelle_indice STRING, resultat_indice DOUBLE, unite_indice STRING, "
                    f"code_support STRING, libelle_support STRING, {POINT}",
    "works": "code_ouvrage STRING, nom_ouvrage STRING, code_departement STRING, nom_commune STRING, "
             "longitude DOUBLE, latitude DOUBLE",
    "volumes": "code_ouvrage STRING, annee INT, code_usage STRING, libelle_usage STRING, volume DOUBLE, "
               "code_departement STRING",
}


def valid_pages(pages: DataFrame, service: str) -> DataFrame:
    """``request``, ``page``, ``size``, ``count`` and ``data`` of each page of ``service``.

    Of a page that landed several times the latest valid one counts; error texts are no pages.
    """
    body = F.from_json("body", f"count BIGINT, data ARRAY<STRUCT<{FIELDS[service]}>>")
    read = (pages.where(F.col("service") == service).withColumn("_body", body)
            .where(F.col("_body.count").isNotNull() & F.col("_body.data").isNotNull()))
    latest = F.max_by(F.struct("size", "_body.count", "_body.data"), F.struct("fetched_at", "page_id"))
    return read.groupBy("request", "page").agg(latest.alias("_page")).select("request", "page", "_page.*")


def page_rows(pages: DataFrame, service: str, distinct: bool = False) -> DataFrame:
    """Data rows of all pages of ``service``, with a point's coordinates as plain columns.

    With ``distinct``, rows that several requests share come once, as needed where batches of site
    codes overlap.
    """
    rows = valid_pages(pages, service).select(F.inline("data"))
    if "geometry" in rows.columns:
        at = lambda k: F.get("geometry.coordinates", F.lit(k))
        rows = rows.withColumns({"longitude": at(0), "latitude": at(1)}).drop("geometry")
    return rows.distinct() if distinct else rows


def audit_requests(pages: DataFrame) -> DataFrame:
    """What has landed of each request of every service, against what its first page announces.

    A page is readable if its body is a JSON object with a count and a data array; the one fetched last counts.
    Requests of which nothing readable landed are listed too.

    * ``n_announced``: rows of the whole request; ``n_pages``: pages needed for them; both null without page 1
    * ``n_landed`` and ``n_rows``: readable pages among them, and their rows
    * ``missing_pages``: those to fetch again; ``complete``: whether none is missing and all rows are there
    """
    key = ["service", "request"]
    body = F.from_json("body", "count BIGINT, data ARRAY<STRING>")
    # bodies are reduced to their counts before anything is shuffled
    read = pages.select(*key, "page", "size", "fetched_at", "page_id", body.alias("_body")).select(
        *key, "page", "size", "fetched_at", "page_id", F.col("_body.count").alias("count"),
        F.when(F.col("_body.count").isNotNull() & F.col("_body.data").isNotNull(), F.size("_body.data")).alias("rows"))
    latest = F.max_by(F.struct("size", "count", "rows"), F.when(F.col("rows").isNotNull(), F.struct("fetched_at", "page_id")))
    each = read.groupBy(*key, "page").agg(latest.alias("p")).select(*key, "page", "p.*")
    landed = F.filter("_pages", lambda p: F.isnull("n_pages") | p["page"].between(1, F.col("n_pages")))
    first = F.col("page") == 1
    whole = each.groupBy(*key).agg(
        F.max(F.when(first, F.col("count"))).alias("n_announced"), F.max(F.when(first & F.col("rows").isNotNull(), F.col("size"))).alias("_size"),
        F.collect_list(F.when(F.col("rows").isNotNull(), F.struct("page", "rows"))).alias("_pages"))
    wanted = F.sequence(F.lit(1), F.coalesce(F.col("n_pages"), F.lit(1)).cast("int"))
    return (whole.withColumn("n_pages", F.greatest(F.lit(1), F.ceil(F.col("n_announced") / F.col("_size"))).cast("long"))
            .withColumn("n_pages", F.when(F.col("n_announced").isNotNull(), F.col("n_pages")))
            .withColumn("_pages", landed)
            .withColumn("missing_pages", F.array_sort(F.array_except(wanted, F.transform("_pages", lambda p: p["page"]))))
            .withColumn("n_rows", F.aggregate("_pages", F.lit(0).cast("long"), lambda total, p: total + p["rows"]))
            .select(*key, "n_announced", "n_pages", F.size("_pages").cast("long").alias("n_landed"), "n_rows", "missing_pages",
                    ((F.size("missing_pages") == 0) & F.coalesce(F.col("n_rows") == F.col("n_announced"), F.lit(False))).alias("complete")))


def missing_pages(pages: DataFrame, service: str) -> DataFrame:
    """``request`` and ``page`` of pages that the row counts call for and that never landed."""
    landed = valid_pages(pages, service)
    last: Column = F.ceil(F.max("count") / F.max("size")).cast("int")
    wanted = landed.groupBy("request").agg(last.alias("_last")).where("_last > 0").select(
        "request", F.explode(F.sequence(F.lit(1), "_last")).alias("page"))
    return wanted.join(landed.select("request", "page"), ["request", "page"], "left_anti")
