"""What differs between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each key that isn't the same in both versions: ``change`` is ``added``, ``removed`` or
    ``changed``, and ``changed_columns`` names the columns that differ, in the order of ``new``.

    A key has at most one row in each version. NULL equals NULL, in keys and values. Both versions
    are brought together by key once, so rows without a partner need no outer join."""
    columns = [name for name in new.columns if name not in keys]
    row = F.struct(*columns)
    both = (old.select(*keys, row.alias("_old"), F.lit(None).cast(new.select(row).schema[0].dataType).alias("_new"))
            .union(new.select(*keys, F.lit(None).cast(old.select(row).schema[0].dataType), row)))
    pairs = both.groupBy(*keys).agg(F.first("_old", ignorenulls=True).alias("_old"), F.first("_new", ignorenulls=True).alias("_new"))
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{name}").eqNullSafe(F.col(f"_new.{name}")), name) for name in columns]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    listed = pairs.select(*keys, change.alias("change"), F.when(change == "changed", differs).alias("changed_columns"))
    return listed.where("change <> 'changed' OR size(changed_columns) > 0")


def row_digest(columns: Sequence[str]) -> list[Column]:
    """128 bits that tell rows apart by ``columns``, in place of long rows that are only compared. NULL
    has a digest of its own."""
    values = [part for name in columns for part in (F.col(name), F.col(name).isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_digest_{seed}") for seed in (1, 2)]


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: ``n_added`` and ``n_removed``, how many rows only ``new`` and only ``old`` has. Rows are
    compared by all columns, NULL equal to NULL, and repeated rows by their number."""
    sides = new.select("*", F.lit(1).alias("_rows")).union(old.select(*new.columns, F.lit(-1)))
    surplus = sides.groupBy(*new.columns).agg(F.sum("_rows").alias("_surplus"))

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.greatest(rows, F.lit(0))), F.lit(0)).cast("long")

    return surplus.agg(total(F.col("_surplus")).alias("n_added"), total(-F.col("_surplus")).alias("n_removed"))
