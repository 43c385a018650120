"""Stored tables, each a folder with one subfolder ``load=<number>`` for every load.

A load counts once Spark has written its ``_SUCCESS`` marker, so an interrupted one is skipped by
readers and can simply be repeated.  Nothing stored is changed or removed: tables that grow are read
over all loads, tables replaced as a whole from the latest one, and tables replaced by year from the
latest load of each year.  Two writers of one table at a time would take the same number; the second
one fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _list(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in files or [])


def _finished(spark: SparkSession, table: str) -> list[str]:
    """Folders of finished loads, oldest first."""
    return [marker.removesuffix("/_SUCCESS") for marker in _list(spark, f"{table}/load=*/_SUCCESS")]


def store(rows: DataFrame, table: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as the next load of ``table`` and return them as stored."""
    spark = rows.sparkSession
    taken = [int(folder.rpartition("=")[2]) for folder in _list(spark, f"{table}/load=*")]
    folder = f"{table}/load={max(taken, default=0) + 1:09d}"
    rows.write.partitionBy(*by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).select(rows.columns)


def read_all(spark: SparkSession, table: str) -> DataFrame | None:
    """Rows of all loads; None before the first one."""
    folders = _finished(spark, table)
    return spark.read.parquet(*folders) if folders else None


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    """Rows of the latest load; None before the first one."""
    folders = _finished(spark, table)
    return spark.read.parquet(folders[-1]) if folders else None


def read_latest_years(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Rows of a table stored by ``year``: those of the latest load that holds the year."""
    finished = set(_finished(spark, table))
    latest = {}
    for folder in _list(spark, f"{table}/load=*/year=*"):
        load, _, year = folder.rpartition("/")
        if load in finished:
            latest[year] = folder
    if not latest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*latest.values()).select(schema.names)


def stored_maximum(spark: SparkSession, table: str, column: str):
    """Largest stored value of ``column``; None for an empty table."""
    rows = read_all(spark, table)
    return None if rows is None else rows.agg(F.max(column)).first()[0]


def log_load(stored: DataFrame, log: str, table: str, run_date: str) -> None:
    """Record when a table was loaded and how many rows came in."""
    store(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table).alias("table_name"), F.lit(run_date).cast("date").alias("load_date"), "n_rows"), log)
