"""Relational building blocks shared by the cleaning, star and report plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martstar.functions.text import present

ORD = "_ord"


def require_present(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows whose listed text columns are neither NULL nor empty.

    The test sees the raw text, so ``' '`` passes and ``'abc'`` in a numeric
    column keeps its row (it is parsed to NULL later).
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(F.col(c))
    return df.where(cond)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each key group under ``order``.

    NULL keys form one group. Spark plans ``row_number() <= n`` with a partial
    group limit on the map side, so each task ships at most ``n`` rows per key
    into the shuffle, even when one key holds most of the rows.
    """
    name = rank_col or "_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(n))
    return ranked if rank_col else ranked.drop(name)


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = ORD) -> DataFrame:
    """Keep the earliest row (lowest ``order_col``) of each key; NULL keys are
    equal to each other. Rows that tie on ``order_col`` are copies."""
    return top_per_group(df, keys, [F.col(order_col).asc()], 1)


def extra_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``(n_rows, n_keys)``: all rows and distinct keys (NULL equal to NULL).

    Grouping by the key with partial aggregation keeps a hot key from landing
    whole in one task.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_keys"),
    )


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose ``child_col`` value does not occur in ``parent_col``.

    A NULL child is an orphan unless the parent also holds NULL (NOT EXISTS
    with NULL-safe equality, not NOT IN). The parent side is reduced to its
    distinct keys before the anti join.
    """
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return child.join(keys, child[child_col].eqNullSafe(keys["_parent_key"]), "left_anti")


def members(fact: DataFrame, fact_col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Rows of ``fact`` whose ``fact_col`` occurs in ``dim`` (a semi join, so a
    repeated dimension key never repeats a fact row)."""
    keys = dim.select(F.col(dim_col).alias("_dim_key"))
    return fact.join(keys, fact[fact_col] == keys["_dim_key"], "left_semi")
