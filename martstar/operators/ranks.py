"""Exact ranks and quantiles without sorting a group in one task.

Equal values are counted first. Each group is then cut into buckets of near values:
the rows before a value are those of the lower buckets plus those before it in its
own. Only one row for each bucket is ever ordered across a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(df: DataFrame, value: str, bucket: Column, groups: Sequence[str] = ()) -> DataFrame:
    """Every different ``value`` of each group with ``n_equal`` rows, ``n_below`` rows with a smaller
    one, and ``n_rows`` of the group. NULL values are left out; NULL groups are groups.

    ``bucket`` must not fall where ``value`` rises. It should have at most some hundred thousand
    results, and each should cover few different values."""
    cells = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n_equal"))
    cells = cells.withColumn("_bucket", bucket)
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = cells.groupBy(*groups, "_bucket").agg(F.sum("n_equal").alias("_rows")).select(
        *[F.col(name).alias(f"_of_{name}") for name in groups], F.col("_bucket").alias("_of_bucket"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_lower"), F.sum("_rows").over(whole).alias("n_rows"))
    same = F.col("_bucket") == F.col("_of_bucket")
    for name in groups:
        same &= F.col(name).eqNullSafe(F.col(f"_of_{name}"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return cells.withColumn("_before", F.coalesce(F.sum("n_equal").over(within), F.lit(0))).join(buckets, same).select(
        *groups, value, "n_equal", (F.col("_lower") + F.col("_before")).alias("n_below"), "n_rows")


def exact_quantiles(df: DataFrame, value: str, quantiles: Mapping[str, float], bucket: Column,
                    groups: Sequence[str]) -> DataFrame:
    """One row for each group with a value: its quantiles, by name, interpolated linearly between the
    neighbours of rank ``1 + q * (n - 1)``. ``bucket`` as in :func:`value_ranks`."""
    ranked = value_ranks(df, value, bucket, groups)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("n_below") < rank) & (rank <= F.col("n_below") + F.col("n_equal")), F.col(value)))

    ends = []
    for name, q in quantiles.items():
        place = F.lit(q) * (F.col("n_rows") - 1) + 1
        ends += [at(F.floor(place)).alias(f"_low_{name}"), at(F.ceil(place)).alias(f"_high_{name}"),
                 F.max(place - F.floor(place)).alias(f"_part_{name}")]
    return ranked.groupBy(*groups).agg(*ends).select(*groups, *[
        (F.col(f"_low_{name}") + (F.col(f"_high_{name}") - F.col(f"_low_{name}")) * F.col(f"_part_{name}")).alias(name)
        for name in quantiles])
