"""An idempotent table sink for streaming updates.

Structured Streaming replays a micro-batch after a failure with the same batch
id. Writing each batch to its own folder `batch_id=<id>` with overwrite makes
a replay replace, never duplicate, what that batch wrote. Readers then keep,
per key, the row of the highest batch id (for updated aggregates) or add the
rows up (for additive partials).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def batch_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch to `table/batch_id=<id>`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, table: str, schema) -> DataFrame:
    """All rows written by `batch_writer`, with their `batch_id`."""
    with_batch = schema
    if "batch_id" not in schema.fieldNames():
        with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(with_batch).parquet(table)


def latest_rows(spark: SparkSession, table: str, schema, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch: the current value of an updated aggregate.

    The maximum of (batch_id, values) per key, found with map-side partial results.
    """
    keys = list(keys)
    values = [f.name for f in schema.fields if f.name not in keys and f.name != "batch_id"]
    rows = read_batches(spark, table, schema)
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])
