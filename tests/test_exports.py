"""Exports that must read back unchanged."""

from __future__ import annotations

import datetime as dt
import os

from limnos.plans import loads
from limnos.sinks.exports import delimited_records, export_delimited, export_records, read_records

SCHEMA = "code string, day date, comment string, n double"
DAY = dt.date(2020, 7, 1)
ROWS = [("a", DAY, ' lac "vert" ; nord ', 1.5), ("", None, "two\nlines\r\nand \\ one;", None), (None, DAY, "", -2.0), ('"', None, None, 0.0),
        ("  ", None, "é\t ", None), ("a", DAY, ' lac "vert" ; nord ', 1.5), (None, None, None, None), (";;", DAY, '""', 1e-9), ("x", DAY, "\\", 3.0)]


def test_records_read_back_unchanged(spark, scratch_dir):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    records = [row["record"] for row in delimited_records(rows).collect()]
    assert records[0] == '"a";2020-07-01;" lac ""vert"" ; nord ";1.5' and records[1].startswith('"";;"two\nlines\r\n') and records[6] == ";;;"
    export_records(rows.repartition(3), f"{scratch_dir}/records")
    key = lambda row: repr(tuple(row))
    assert sorted(read_records(spark, f"{scratch_dir}/records", rows.schema).collect(), key=key) == sorted(rows.collect(), key=key)
    export_records(rows.limit(0), f"{scratch_dir}/none")
    assert read_records(spark, f"{scratch_dir}/none", rows.schema).count() == 0


def test_plain_exports_keep_spaces_and_double_quotes(spark, scratch_dir):
    export_delimited(spark.createDataFrame([(' lac "vert" ; nord ', 2.5)], "a string, b double"), f"{scratch_dir}/out", decimal_comma=True)
    assert spark.read.text(f"{scratch_dir}/out").collect()[1]["value"] == '" lac ""vert"" ; nord ";2,5'


def test_every_ban_is_exported(spark, sf0001):
    bans = spark.read.parquet(os.path.join(sf0001, "bathing_bans.parquet"))
    assert loads.export_bathing_bans(spark, sf0001).count() == bans.count()
