"""Delimited deliveries with banners, drifting headers, other encodings and files cut between tasks."""

from limnos.sources.delimited import read_delimited_many


def test_latin_file_with_quoted_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('Export\r\ncode;"nom; lieu"\r\n007; étang \r\n\r\n008;"a;b"\r\n'.encode("latin-1"))
    read = read_delimited_many(spark, [str(tmp_path / "a.csv")], banner_lines=1, encoding="ISO-8859-1")
    assert read.columns == ["code", "nom; lieu"]
    assert sorted(map(tuple, read.collect())) == [("007", "étang"), ("008", "a;b")]


def test_files_bind_by_name_and_large_ones_are_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text("﻿code;n\n" + "".join(f"{i:05d};{i}\n" for i in range(5000)), "utf-8")
    (tmp_path / "b.csv").write_text("n;code\n7;x\n", "utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        read = read_delimited_many(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
        assert read.rdd.getNumPartitions() > 3
        assert {tuple(row) for row in read.collect()} == {(f"{i:05d}", str(i)) for i in range(5000)} | {("x", "7")}
        assert read.count() == 5001
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
