"""Ranks over a whole table, taken by many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.session import checkpoint_dir

#: ``monotonically_increasing_id`` counts the rows of a partition in its lower bits.
_ROW_BITS = 33


def with_rank(frame: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``frame`` with its rows numbered from 1 in ``order``, as column ``name``.

    Rows are range-partitioned by ``order`` and numbered within each partition; each partition is then
    moved by the number of rows before it.  Only those counts, one for each partition, are gathered.
    Rows that are equal in ``order`` get different numbers, in no fixed order.  Columns of ``frame``
    keep their values; a column called ``name`` is replaced.
    """
    checkpoint_dir(frame.sparkSession)
    # written before, as finding the ranges reads all rows once more, and after, as they could be cut elsewhere next time
    cut = (frame.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
           .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", _ROW_BITS)
    before, starts = 0, {}
    for row in sorted(cut.groupBy(part.alias("part")).count().collect()):
        starts[row["part"]] = before
        before += row["count"]
    if not starts:
        return cut.withColumn(name, F.lit(0).cast("long")).drop("_place")
    first = F.element_at(F.create_map(*(F.lit(x) for item in starts.items() for x in item)), part)
    return cut.withColumn(name, first.cast("long") + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1) + 1).drop("_place")
