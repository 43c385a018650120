"""Bounded samples of a table, the same on every run, to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the ids of one value are ranked in.
SLICES = 64


def sample_rows(frame: DataFrame, rows: int, by: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``frame``, or as many for each value of ``by``.

    Rows are chosen by the hash of ``doc_id``; repeats of a chosen id come along.  Only ids and
    ``by`` are ranked; the chosen ids, which are few whatever the size of ``frame``, are then
    broadcast to pick whole rows.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    ids = frame.where(F.col("doc_id").isNotNull())
    if by is None:
        ids = ids.select("doc_id").orderBy(order, "doc_id").limit(rows)
    else:
        # ranked in slices first, so that no task meets all ids of a common value
        ids = ids.select("doc_id", by, F.pmod(order, F.lit(SLICES)).alias("_slice"))
        for group in ((by, "_slice"), (by,)):
            rank = F.row_number().over(Window.partitionBy(*group).orderBy(order, "doc_id"))
            ids = ids.withColumn("_rank", rank).where(F.col("_rank") <= rows)
    return frame.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id", "left_semi")
