"""Delimited exports for readers outside the warehouse.

``export_records`` writes tables so that they read back unchanged: texts stand in quotes, nulls don't.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from limnos.functions.scalars import format_number

#: Stands for an empty text while a file is read, since Spark takes empty values for nulls.
_EMPTY = "\ufdd0"


def export_delimited(rows: DataFrame, folder: str, by: Sequence[str] = (), decimal_comma: bool = False) -> None:
    """Write ``rows`` as semicolon files in UTF-8 with a header and empty nulls.

    Texts keep their outer spaces, and quotes inside them are doubled.  ``by`` gives every value of these columns a
    folder of its own.  An existing folder is an error.
    """
    if decimal_comma:
        rows = rows.select(*[F.translate(format_number(name), ".", ",").alias(name) if kind == "double"
                             else F.col(name) for name, kind in rows.dtypes])
    if by:
        rows = rows.hint("rebalance", *by)
    rows.write.partitionBy(*by).csv(folder, sep=";", header=True, nullValue="", encoding="UTF-8", escape='"',
                                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def _field(name: str, text: bool) -> Column:
    value = F.col(name).cast("string")
    written = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')) if text else value
    return F.coalesce(written, F.lit(""))


def delimited_records(rows: DataFrame) -> DataFrame:
    """``record``: each row as one semicolon record.

    Texts stand in double quotes, with quotes inside doubled; they may hold semicolons and line breaks.  Other values
    stand as they are, and a null leaves nothing between its separators.
    """
    return rows.select(F.concat_ws(";", *(_field(f.name, isinstance(f.dataType, StringType)) for f in rows.schema)).alias("record"))


def export_records(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as ``delimited_records`` in UTF-8; each file begins with a line of column names.

    An existing folder is an error.
    """
    header = ";".join(rows.columns)

    def with_header(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([header])], names=["record"])
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, names=["record"])

    delimited_records(rows).mapInArrow(with_header, "record string").write.text(folder, lineSep="\n")


def read_records(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Rows of the files that ``export_records`` wrote; one that doesn't fit ``schema`` is an error.

    A record can span lines, so each file is read by one task.
    """
    read = spark.read.schema(schema).csv(
        folder, sep=";", header=True, multiLine=True, encoding="UTF-8", escape='"', emptyValue=_EMPTY, lineSep="\n", mode="FAILFAST",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
    return read.select(*(F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema))
