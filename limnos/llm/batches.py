"""Passing whole texts through Python in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Rows handled at once.
ROWS_AT_ONCE = 512
#: Bytes of texts handled at once.  A single longer text still comes whole.
BYTES_AT_ONCE = 4 << 20
#: Rows that Spark hands to Python at once, held on both sides; its own default is meant for short rows.
ROWS_SENT = "1000"


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``, and of few rows where texts are long."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            size = min(ROWS_AT_ONCE, batch.num_rows - start)
            while size > 1 and batch.slice(start, size).nbytes > BYTES_AT_ONCE:
                size = -(-size // 2)
            yield batch.slice(start, size)
            start += size


def send_few_rows(spark: SparkSession) -> None:
    """Have the session hand rows with texts to Python in small numbers, from now on."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= int(ROWS_SENT):
        spark.conf.set(name, ROWS_SENT)


def map_batches(frame: DataFrame, function: Callable[[pa.RecordBatch], dict[str, object]],
                schema: str) -> DataFrame:
    """Rows made by ``function`` from each small batch of ``frame``.

    ``function`` returns the columns of ``schema`` by name, as Arrow arrays or lists.
    """
    send_few_rows(frame.sparkSession)
    names = StructType.fromDDL(schema).names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = function(batch)
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x, pa.Array) else pa.array(x) for x in (made[n] for n in names)],
                names=names)

    return frame.mapInArrow(run, schema)
