"""Bathing seasons from the yearly exchange workbooks of the health agencies.

Each workbook lists the sites, the cyanobacteria counts and the bans of one season.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnos.session import checkpoint_dir
from limnos.sinks.stored import store
from limnos.sources.tables import Tables
from limnos.sources.workbooks import cell, read_workbooks

#: Rows above the header of the two sheets with results.
BANNER_ROWS = 4
COUNTS, BANS, SITES = ".*Dénombrements Cyanos", ".*(?:Fermetures|Interdictions) Détail", ".*Liste des sites"
SITE = "SIT - Code national"
#: The count's header drifts, but always says so.
VALUE = "(?i:.*valeur traduite.*)"
#: Cells per ml above which bathing is discouraged.
LIMIT = 100_000


def workbook_rows(files: DataFrame) -> DataFrame:
    """Rows of all three kinds of sheets: ``file_name``, ``sheet``, ``row`` and ``cells``."""
    sheets = read_workbooks(files, SITES).union(read_workbooks(files, f"{COUNTS}|{BANS}", banner_rows=BANNER_ROWS))
    return sheets.select("file_name", "sheet", "row", "cells")


def workbook_cells(files: DataFrame) -> DataFrame:
    """One row for each filled cell: ``file_name``, ``sheet``, ``row``, ``header`` and ``value``."""
    return workbook_rows(files).select("file_name", "sheet", "row", F.explode("cells").alias("header", "value"))




def typed_sheets(rows: DataFrame) -> dict[str, DataFrame]:
    """Tables ``sites``, ``counts`` and ``bans`` from the rows of ``workbook_rows``.

    Rows that repeat within a year count once, whatever workbook and order of columns they come in.  Rows
    without a site code are left out.  A count below its limit (``<``) is 0, and one that is no number is null.
    """
    value = F.regexp_replace(cell(VALUE), r"(?U)\s", "")
    content = F.array_sort(F.map_entries(F.transform_keys("cells", lambda name, _: F.when(name.rlike(f"^{VALUE}$"), F.lit("value")).otherwise(name))))
    own = rows.select("sheet", F.regexp_extract("sheet", r"^\d{4}", 0).try_cast("int").alias("year"), cell(SITE).alias("site_code"),
                      "cells", content.alias("content")).where("site_code IS NOT NULL")

    def table(sheet: str, **columns: Column) -> DataFrame:
        typed = own.where(F.col("sheet").rlike(f"^(?:{sheet})$")).select(
            "site_code", "year", "content", *(column.alias(name) for name, column in columns.items()))
        return typed.distinct().drop("content")

    return {"sites": own.select("site_code", "year", cell("Observations").alias("remark")).distinct(),
            "counts": table(COUNTS, sampled_on=cell("PLV - Date").try_cast("date"),
                            n_cells=F.when(value.startswith("<"), F.lit(0)).otherwise(value.try_cast("long")).cast("long")),
            "bans": table(BANS, ban_start=cell("INT - Date de début").try_cast("date"), ban_end=cell("INT - Date de fin").try_cast("date"))}


def _season_days(start: Column, end: Column) -> Column:
    """Days of the year's season (15 June to 14 September) from ``start`` on and before ``end``."""
    day = lambda month, number: F.make_date("year", F.lit(month), F.lit(number))
    return F.greatest(F.lit(0), F.datediff(F.least(end, day(9, 15)), F.greatest(start, day(6, 15))))


def season_report(sites: DataFrame, counts: DataFrame, bans: DataFrame) -> DataFrame:
    """One row for each site and year: samples, largest count, days above ``LIMIT``, days banned and remarks.

    A count holds until the site's next one; of several on a day the largest does.  Days of overlapping bans count once.
    """
    key = ["site_code", "year"]
    in_order = Window.partitionBy(*key)
    samples = counts.groupBy(*key).agg(F.count(F.lit(1)).alias("n_samples"), F.max("n_cells").alias("max_count"))
    held = (counts.where("n_cells IS NOT NULL AND sampled_on IS NOT NULL").groupBy(*key, "sampled_on").agg(F.max("n_cells").alias("n_cells"))
            .withColumn("until", F.coalesce(F.lead("sampled_on").over(in_order.orderBy("sampled_on")), F.lit("9999-12-31").cast("date"))))
    over = held.where(F.col("n_cells") > LIMIT).groupBy(*key).agg(
        F.sum(_season_days(F.col("sampled_on"), F.col("until"))).cast("int").alias("days_over_limit"))
    earlier = in_order.orderBy("ban_start", "ban_end").rowsBetween(Window.unboundedPreceding, -1)
    banned = (bans.where("ban_start IS NOT NULL AND ban_end IS NOT NULL").withColumn("counted", F.max("ban_end").over(earlier))
              .groupBy(*key).agg(F.sum(_season_days(F.greatest("ban_start", "counted"), F.col("ban_end"))).cast("int").alias("ban_days")))
    remarks = sites.groupBy(*key).agg(F.array_sort(F.collect_set("remark")).alias("remarks"))
    none = lambda name, kind: F.coalesce(name, F.lit(0).cast(kind)).alias(name)
    return (remarks.join(samples, key, "left").join(over, key, "left").join(banned, key, "left").select(
        *key, none("n_samples", "long"), "max_count", none("days_over_limit", "int"), none("ban_days", "int"), "remarks"))


def load_season_report(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the typed tables of all workbooks and the season report made from them; return the report."""
    home = warehouse or f"{checkpoint_dir(spark).rstrip('/')}/warehouse-{uuid.uuid4().hex}"
    # the workbooks are parsed once; the tables are read from what was stored
    rows = store(workbook_rows(Tables(spark, tables_dir).delivery_files), f"{home}/bathing_workbook_rows")
    tables = {name: store(table, f"{home}/bathing_workbook_{name}") for name, table in typed_sheets(rows).items()}
    return store(season_report(**tables), f"{home}/bathing_season_report")


def run_workbook_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled cells of all delivered workbooks."""
    return workbook_cells(Tables(spark, tables_dir).delivery_files)
