"""An append-only, batch-keyed changelog used as the sink of streaming jobs.

Each micro-batch writes its rows to ``<target>/batch_id=<n>``. The write is
skipped when that folder is already committed, so a batch that Structured
Streaming replays after a failure is never written twice, and the streaming
checkpoint guarantees no batch is lost. Readers take, per key, the rows of the
latest batch that touched it, which gives upsert semantics on plain Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martstar.sources.fs import committed, join_path, path_exists

BATCH_COL = "batch_id"


def batch_path(target: str, batch_id: int) -> str:
    return join_path(target, f"{BATCH_COL}={batch_id}")


def append_batch(df: DataFrame, target: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write one micro-batch's rows; returns False when it was already written.

    A replayed batch whose earlier attempt did not commit appends again;
    readers keep one row per key, so rows repeated that way do not count twice.
    """
    path = batch_path(target, batch_id)
    if committed(df.sparkSession, path):
        return False
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def read_changes(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Every committed change row with its ``batch_id``; empty if none yet.
    ``schema`` lists the stored columns, partition columns included."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    if not path_exists(spark, target):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", target).parquet(join_path(target, f"{BATCH_COL}=*"))


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of the latest batch per key (all of them, when a batch wrote
    several rows for one key). The window is partitioned by key, so a task
    holds one key's history, not the whole table."""
    w = Window.partitionBy(*keys)
    latest = changes.withColumn("_latest", F.max(BATCH_COL).over(w))
    return latest.where(F.col(BATCH_COL) == F.col("_latest")).drop("_latest", BATCH_COL)


def newest_row_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the row written by the latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    ranked = changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return ranked.drop("_rn", BATCH_COL)
