"""Access to the delivered tables stored as Parquet, one file or folder per table.

Reads are lazy; Catalyst prunes columns and pushes filters into the scan, so jobs
select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` below ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy scan of one delivered table."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).stations``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
