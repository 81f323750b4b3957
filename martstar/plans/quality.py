"""Quality suites for the clean layer and the star, plus profiling reports.

``validate_clean`` and ``validate_dwh`` return issue rows and never raise;
``gate`` turns a suite into pass/fail and raises on error-level issues.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.functions import parse_timestamp
from martstar.operators.checks import (
    ForeignKey,
    RangeRule,
    null_profile,
    numeric_summary,
    range_counts,
    table_issues,
    union_issues,
)
from martstar.operators.relational import extra_key_rows, orphans
from martstar.plans.cleaning import CLEAN_TABLES, ORDER_TIMESTAMPS, dedup_inputs
from martstar.sources.raw import ORD, RAW_COLUMNS, RAW_TABLES

RETENTION_THRESHOLD = 80.0

# Range rules of the clean suite, per table.
CLEAN_RANGE_RULES: dict[str, tuple[RangeRule, ...]] = {
    "order_items": (RangeRule("price", "min", 0), RangeRule("freight_value", "min", 0)),
    "order_payments": (
        RangeRule("payment_value", "min", 0),
        RangeRule("payment_installments", "min", 1),
    ),
    "order_reviews": (RangeRule("review_score", "min", 1), RangeRule("review_score", "max", 5)),
}

# Columns whose nulls the clean suite profiles, per table.
CLEAN_PROFILE_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"),
    "order_items": ("price", "freight_value", "product_id", "seller_id"),
    "order_payments": ("payment_value", "payment_installments"),
    "order_reviews": ("review_score",),
    "products": ("product_category_name", "product_weight_g"),
    "customers": ("customer_city", "customer_state"),
    "sellers": ("seller_city", "seller_state"),
}

FACT_KEYS = ("order_id", "order_item_id", "customer_id", "product_id", "seller_id", "date_id")
FACT_MEASURES = ("item_price", "payment_value_allocated", "freight_value")
FACT_TABLE = "dwh.fact_sales"


def _spark(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def validate_clean(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Issue rows of the clean layer: empty tables (error), values beyond the
    range rules (warning) and item or payment rows whose order is unknown
    (error). Reviews and products are not checked for orphans. Each table is
    read once for all of its rules."""
    parts = []
    for name in CLEAN_TABLES:
        fks = []
        if name in ("order_items", "order_payments"):
            fks = [ForeignKey("order_id", clean["orders"], "order_id", "orders.order_id")]
        parts.append(
            table_issues(clean[name], f"clean.{name}", True, CLEAN_RANGE_RULES.get(name, ()), foreign_keys=fks)
        )
    return union_issues(_spark(clean), parts)


def retention(fact: DataFrame, items: DataFrame) -> DataFrame:
    """One row: clean item rows, fact rows, their share in percent (0 without
    items) and whether it is below the 80% threshold."""
    n_items = items.agg(F.count(F.lit(1))).scalar()
    one = fact.agg(F.count(F.lit(1)).alias("n_fact")).select(n_items.cast("long").alias("n_items"), F.col("n_fact").cast("long"))
    pct = F.coalesce(F.try_divide(F.col("n_fact").cast("double"), F.col("n_items").cast("double")) * 100, F.lit(0.0))
    return one.select(
        "n_items", "n_fact", pct.alias("retention_pct"), (pct < F.lit(RETENTION_THRESHOLD)).alias("below_threshold")
    )


def validate_dwh(star: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]) -> DataFrame:
    """Issue rows of the star, all on ``dwh.fact_sales``: an empty fact gives a
    single ``row_count`` error; otherwise null keys and unknown customer,
    product or date members are errors, negative measures and a retention
    below 80% of clean items are warnings. Sellers and orders are not checked.
    The fact is read once for all rules."""
    fks = [
        ForeignKey(col, star[dim], col, f"{dim}.{col}")
        for col, dim in (("customer_id", "dim_customer"), ("product_id", "dim_product"), ("date_id", "dim_date"))
    ]
    issues = table_issues(
        star["fact_sales"],
        FACT_TABLE,
        True,
        [RangeRule(c, "min", 0) for c in FACT_MEASURES],
        FACT_KEYS,
        fks,
        retention_of=clean["order_items"],
        retention_threshold=RETENTION_THRESHOLD,
        retention_text="of clean order items reached the fact",
    )
    return union_issues(_spark(star), [issues])


def clean_null_profile(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Null counts and shares of the profiled columns of each clean table."""
    parts = [null_profile(clean[t], t, cols) for t, cols in CLEAN_PROFILE_COLUMNS.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def clean_range_checks(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Violation and checked counts of every clean range rule, zeros included."""
    parts = [range_counts(clean[t], t, rules) for t, rules in CLEAN_RANGE_RULES.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def clean_foreign_key_checks(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows, orphan rows and distinct orphan values (NULL counted once)
    for the order references of items and payments."""
    parts = []
    for child in ("order_items", "order_payments"):
        df = clean[child]
        orph = orphans(df, "order_id", clean["orders"], "order_id")
        per_value = orph.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k"))
        n_child = df.agg(F.count(F.lit(1))).scalar()
        parts.append(
            per_value.agg(
                F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("n_orphan_rows"),
                F.count(F.lit(1)).cast("long").alias("n_orphan_values"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit("order_id").alias("child_column"),
                F.lit("orders").alias("parent_table"),
                F.lit("order_id").alias("parent_column"),
                n_child.cast("long").alias("n_child_rows"),
                "n_orphan_rows",
                "n_orphan_values",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def orphan_rows(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Item, payment and review rows whose order is not a clean order."""
    specs = (
        ("order_items", F.col("order_item_id").cast("string")),
        ("order_payments", F.col("payment_sequential").cast("string")),
        ("order_reviews", F.col("review_id")),
    )
    parts = [
        orphans(clean[t], "order_id", clean["orders"], "order_id").select(
            F.lit(t).alias("table"), "order_id", key.alias("child_key")
        )
        for t, key in specs
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def fact_null_keys(fact: DataFrame) -> DataFrame:
    """Null counts and shares of the six fact key columns."""
    return null_profile(fact, FACT_TABLE, FACT_KEYS).select("column", "n_rows", "n_null", "null_pct")


def fact_numeric_summary(fact: DataFrame) -> DataFrame:
    """Count, min, max and mean of item price and allocated payment."""
    return numeric_summary(fact, ("item_price", "payment_value_allocated"))


def dedup_drop_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows each cleaner's keep-first step removes after its required-field
    filter (products counted before the translation join)."""
    parts = [
        extra_key_rows(df, keys).select(
            F.lit(name).alias("table"), (F.col("n_rows") - F.col("n_keys")).alias("n_dropped")
        )
        for name, (df, keys) in dedup_inputs(raw).items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# Natural key of each raw table, as exported text.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "product_category_translation": ("product_category_name",),
}


def raw_duplicate_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct keys, rows repeating a key and rows
    repeating a whole record (``_ord`` ignored). Keys are raw text, NULL equal."""
    parts = []
    for t in RAW_TABLES:
        keyed = extra_key_rows(raw[t], RAW_KEYS[t])
        n_records = raw[t].groupBy(*RAW_COLUMNS[t]).agg(F.count(F.lit(1)).alias("_k")).agg(F.count(F.lit(1))).scalar()
        parts.append(
            keyed.select(
                F.lit(t).alias("table"),
                "n_rows",
                "n_keys",
                (F.col("n_rows") - F.col("n_keys")).alias("n_extra_key_rows"),
                (F.col("n_rows") - n_records).cast("long").alias("n_extra_record_rows"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def order_timestamp_rejects(raw_orders: DataFrame) -> DataFrame:
    """Every present raw order timestamp that does not parse, one row per value."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), parse_timestamp(F.col(c)).isNull().alias("bad"))
            for c in ORDER_TIMESTAMPS
        ]
    )
    exploded = raw_orders.select(ORD, "order_id", F.inline(cells))
    return exploded.where(F.col("value").isNotNull() & F.col("bad")).select(ORD, "column", "order_id", "value")

