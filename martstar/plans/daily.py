"""The daily load: export deliveries are added to stored raw tables, and the star follows.

A delivery holds the rows exported since the last one. Its new rows are stored as one more
piece of the raw tables, so nothing stored before is written again. The star is then brought
up to date for the keys that new rows can touch: a late payment changes its order's earlier
items, and a product or customer that comes late lets waiting items into the fact. Only rows of
touched keys are joined, de-duplicated and compared. All others are copied as they are.

A release of the star has the number of the last piece it covers. If a load stops after its
rows were stored, the next load, or the same one repeated, starts from the first piece that
the star lacks. Rows that are stored already are told by ``_ord`` and not stored again. One
load at a time may run on a target. Quality issues don't stop a load.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.operators.changes import row_changes, row_digest
from martstar.operators.relational import members
from martstar.plans import star
from martstar.plans.model import Warehouse
from martstar.sources.layers import MONTH_COLUMN, read_pieces, releases, row_counts, stored, write_layer
from martstar.sources.raw import ORD, RAW_TABLES, empty_raw, raw_schema

PIECES, STAR = "raw_pieces", "daily_star"
#: The column that names what a row of a star table was derived from. Days follow from all orders.
STAR_KEYS = {"dim_customer": "customer_id", "dim_product": "product_id", "dim_seller": "seller_id",
             "dim_order": "order_id", "fact_sales": "order_id"}
#: Raw columns that no star table is derived from.
UNUSED = {"orders": ("order_approved_at", "order_delivered_carrier_date"), "order_items": ("shipping_limit_date",),
          "products": ("product_photos_qty",),
          "order_reviews": ("review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp")}


def stored_raw(spark: SparkSession, target: str, after: int = 0) -> dict[str, DataFrame]:
    """The stored raw tables, or only what pieces with a number above ``after`` brought."""
    return read_pieces(spark, target, PIECES, {table: raw_schema(table) for table in RAW_TABLES}, after)


def append_delivery(spark: SparkSession, delivery: Mapping[str, DataFrame], target: str) -> dict[str, int]:
    """Store the rows of ``delivery`` that aren't stored yet, each once; new rows per table. Tables
    that the delivery lacks get none."""
    known, new = stored_raw(spark, target), {}
    for table in RAW_TABLES:
        rows = delivery.get(table, empty_raw(spark, table))
        # Pieces hold ranges of positions, so these bounds spare most of the stored files.
        first, last = rows.agg(F.min(ORD)).scalar(), rows.agg(F.max(ORD)).scalar()
        seen = known[table].where((F.col(ORD) >= first) & (F.col(ORD) <= last)).select(ORD)
        new[table] = rows.dropDuplicates([ORD]).join(seen, ORD, "left_anti").select(*raw_schema(table).names)
    return write_layer(new, target, PIECES)


def _touched(raw: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys of orders, customers, products and sellers whose star rows may change with ``new`` rows."""
    translated = new["product_category_translation"].select(F.col("product_category_name").alias("_category"))
    in_category = F.col("product_category_name").eqNullSafe(F.col("_category"))
    orders = [
        new["orders"], new["order_items"], new["order_payments"], new["order_reviews"],
        members(raw["orders"], "customer_id", new["customers"], "customer_id"),
        members(raw["order_items"], "product_id", new["products"], "product_id"),
        # A review may have been counted for another order until an earlier line came.
        members(raw["order_reviews"], "review_id", new["order_reviews"], "review_id"),
    ]
    products = [new["products"], raw["products"].join(translated, in_category, "left_semi")]
    sources = {"order_id": orders, "customer_id": [new["customers"]], "product_id": products, "seller_id": [new["sellers"]]}
    return {key: reduce(DataFrame.union, [rows.select(key) for rows in tables]).where(F.col(key).isNotNull()).distinct()
            for key, tables in sources.items()}


def _derived(raw: Mapping[str, DataFrame], touched: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The star rows of touched keys, from all raw rows that have a say in them."""
    # Lines are moved and stored whole, so what the star doesn't need is left empty.
    raw = {table: rows.withColumns({name: F.lit(None).cast("string") for name in UNUSED.get(table, ())}) for table, rows in raw.items()}

    def of(table: str, key: str, rows: DataFrame) -> DataFrame:
        return members(raw[table], key, rows, key)

    order_keys = touched["order_id"]
    lines = stored({table: of(table, "order_id", order_keys) for table in ("orders", "order_items", "order_payments", "order_reviews")})
    around_orders = Warehouse({
        **raw, **lines,
        "order_reviews": of("order_reviews", "review_id", lines["order_reviews"]),
        "customers": of("customers", "customer_id", lines["orders"]),
        "products": of("products", "product_id", lines["order_items"]),
    }).star
    alone = Warehouse({**raw, **{table: of(table, key, touched[key]) for table, key in (
        ("customers", "customer_id"), ("products", "product_id"), ("sellers", "seller_id"))}}).star
    return {name: (around_orders if key == "order_id" else alone)[name] for name, key in STAR_KEYS.items()}


def refresh_star(spark: SparkSession, target: str) -> DataFrame:
    """Bring the stored star up to date with the stored raw tables. One row for each star table:
    ``n_rows``, and ``n_added`` and ``n_removed`` against the star before, a changed row counting in both."""
    done, pieces = releases(spark, target, STAR), releases(spark, target, PIECES)
    raw = stored_raw(spark, target)
    schema = "table string, n_rows bigint, n_added bigint, n_removed bigint"
    if not done:
        counts = write_layer(dict(Warehouse(raw).star), target, STAR, number=pieces[-1].number if pieces else None)
        return spark.createDataFrame([(name, n, n, 0) for name, n in counts.items()], schema)
    old = {name: rows.drop(MONTH_COLUMN) for name, rows in done[-1].read(spark, star.STAR_TABLES).items()}
    new = stored_raw(spark, target, done[-1].number)
    if all(rows.isEmpty() for rows in new.values()):
        return row_counts(old).select("table", "n_rows", F.lit(0).cast("long").alias("n_added"), F.lit(0).cast("long").alias("n_removed"))

    touched = stored(_touched(raw, new))
    derived = {name: rows.drop(MONTH_COLUMN) for name, rows in stored(_derived(raw, touched)).items()}
    tables, changes = {}, {}
    for name, key in STAR_KEYS.items():
        tables[name] = old[name].join(touched[key], key, "left_anti").select(*derived[name].columns).union(derived[name])
        digest = row_digest(derived[name].columns)
        before = members(old[name].select(key, *digest), key, touched[key], key).drop(key)
        changes[name] = row_changes(before, derived[name].select(*digest))
    # Every clean order has a row in its dimension, so the days with purchases are found there.
    tables["dim_date"] = star.dim_date(tables["dim_order"])
    changes["dim_date"] = row_changes(old["dim_date"], tables["dim_date"])
    found = reduce(DataFrame.union, [rows.select(F.lit(name), "*") for name, rows in changes.items()]).collect()
    counts = write_layer(tables, target, STAR, number=pieces[-1].number)
    return spark.createDataFrame([(name, counts[name], added, removed) for name, added, removed in found], schema)


def daily_load(spark: SparkSession, delivery: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Take up one delivery of raw rows and return what it changed, as :func:`refresh_star` does."""
    append_delivery(spark, delivery, target)
    return refresh_star(spark, target)
