"""Delimited file deliveries: semicolon files with a header, optional banner lines
before it, a byte-order mark, padded cells, and headers that drift between files.

Every value is read as text so zero-padded codes keep their zeros.  Spark splits large
files between tasks; only the first lines of each file reach the driver, to bind files
by column name.  A cell can't hold a line break.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"


def _first_lines(spark: SparkSession, path: str, count: int, encoding: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
    try:
        return [(reader.readLine() or "").removeprefix(BOM) for _ in range(count)]
    finally:
        reader.close()


def _lines(spark: SparkSession, paths: Sequence[str], encoding: str) -> DataFrame:
    """Lines that aren't empty, and whether each lies in the first block of its file."""
    whole_line = {"sep": "\x01", "quote": "", "escape": "", "maxCharsPerColumn": -1}
    lines = spark.read.schema("line string").options(encoding=encoding, **whole_line).csv(list(paths))
    return lines.select(F.regexp_replace("line", "^" + BOM, "").alias("line"),
                        (F.col("_metadata.file_block_start") == 0).alias("in_first_block")).where("line <> ''")


def read_delimited_many(spark: SparkSession, paths: Sequence[str], sep: str = ";",
                        banner_lines: int = 0, trim: bool = True,
                        encoding: str = "UTF-8") -> DataFrame:
    """Read delimited files, skip ``banner_lines`` per file, bind them by column name.

    Columns missing from a file are null; cells are trimmed when ``trim``.  A line of the
    first block that repeats the header or a banner line is no row either.
    """
    files, tops = defaultdict(list), defaultdict(set)
    for path in paths:
        *banner, header = _first_lines(spark, path, banner_lines + 1, encoding)
        files[header].append(path)
        tops[header].update(banner, [header])
    out = None
    for header in sorted(files):
        names = [name.strip() for name in next(csv.reader([header], delimiter=sep))]
        schema = ", ".join(f"`_c{i}` string" for i in range(len(names)))
        rows = _lines(spark, files[header], encoding).where(
            ~(F.col("in_first_block") & F.col("line").isin(list(tops[header]))))
        cells = rows.select(F.from_csv("line", schema, {"sep": sep}).alias("_r"))
        part = cells.select(*[
            (F.regexp_replace(cell, r"(?U)^\s+|\s+$", "") if trim else cell).alias(name)
            for name, cell in ((name, F.col(f"_r._c{i}")) for i, name in enumerate(names))])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def select_delivery(spark: SparkSession, folder: str, pattern: str) -> str:
    """The single file of ``folder`` whose name matches ``pattern``.

    Lock files (``~$...``) are ignored; no match or several matches raise, so a
    job never picks one of two deliveries silently.
    """
    listing = (spark.read.format("binaryFile").load(folder).select("path")
               .withColumn("_name", F.regexp_extract("path", r"([^/]+)$", 1)))
    hits = listing.filter(~F.col("_name").startswith("~") & F.col("_name").rlike(pattern))
    found = [r["path"] for r in hits.limit(2).collect()]
    if len(found) != 1:
        raise ValueError(f"expected one delivery matching {pattern!r} in {folder}, "
                         f"found {len(found) if len(found) < 2 else 'several'}")
    return found[0]
