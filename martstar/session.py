"""Spark settings that suit these jobs, applied only where the caller set nothing.

Adaptive execution re-plans joins from runtime sizes (broadcasting dimensions
that turn out small), splits skewed join partitions (a hot seller, product or
customer) and coalesces small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "martstar", **overrides: str) -> SparkSession:
    """A session with the recommended settings. ``overrides`` win over them,
    and a setting given at launch (spark-submit ``--conf``, the builder, or
    ``spark-defaults.conf``) is kept as given."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    launched = spark.sparkContext.getConf()
    for key, value in {**RECOMMENDED, **overrides}.items():
        if key in overrides or not launched.contains(key):
            spark.conf.set(key, value)
    return spark
