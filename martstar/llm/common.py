"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.sources.fs import join_path, shared_dir


def kept(frame: DataFrame) -> DataFrame:
    """Store a frame once in the cluster's shared checkpoint folder and go on from there.

    Later steps then neither repeat the work nor depend on an executor that may be lost."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def row_key(*columns: str) -> Column:
    """A hash that names a row by its content. Nulls count as values, so no row is left
    out of a join, and repeated rows share a key and therefore a result."""
    return F.xxhash64(*[F.col(f"`{name}`") for name in columns])


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path for new files in the cluster's shared folder that nothing else uses."""
    return join_path(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def let_workers_import(spark: SparkSession) -> None:
    """Have Python workers look for this package where the driver found it. On a cluster without a
    shared folder for code, pass the package with ``--py-files``."""
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(":")
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = ":".join([root, *filter(None, paths)])
