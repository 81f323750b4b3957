"""End-to-end jobs: ingest, the gated clean and star loads, the full warehouse
refresh, the sales report and the database export.

Actions happen only here. A layer is written first and its gate then reads what
was written. Only a layer that passes becomes visible, all tables at once, so a
failed gate or write leaves the layer (and any later one) as it was.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.functions import (
    is_canceled,
    is_delivered,
    as_money,
    money_sum0,
    on_time_strict,
    parse_integral,
    parse_number,
    parse_timestamp,
    percent,
    ratio,
    round_half_even,
)
from martstar.operators.checks import enforce
from martstar.plans import analytics, cleaning, quality, star
from martstar.plans.model import Warehouse
from martstar.sources.layers import (
    MONTH_COLUMN,
    counts_frame,
    read_jdbc_table,
    read_layer,
    releases,
    row_counts,
    stored,
    write_jdbc_table,
    write_layer,
)
from martstar.sources.raw import ORD, RAW_COLUMNS, RAW_TABLES, read_inferred, read_raw_tables

log = logging.getLogger(__name__)

RAW_LAYER, CLEAN_LAYER, STAR_LAYER = "raw", "clean", "dwh"


def raw_ingest(
    spark: SparkSession,
    paths: Mapping[str, str | None],
    target: str,
    fmt: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load the eight exports as text tables (NA tokens to NULL, ``_ord`` kept)
    and replace the raw layer under ``target``. An absent source gives an empty
    table. Returns ``(table, n_rows)``."""
    raw = read_raw_tables(spark, paths, fmt, multiline)
    return counts_frame(spark, write_layer(raw, target, RAW_LAYER))


def gate_clean(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Run the clean suite; raise on errors, else return the gate row."""
    return enforce(quality.validate_clean(clean))


def gate_star(star_tables: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]) -> DataFrame:
    """Run the star suite; raise on errors, else return the gate row."""
    return enforce(quality.validate_dwh(star_tables, clean))


def load_clean(raw: Mapping[str, DataFrame], target: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Clean the raw tables, write and gate them, and make them the clean layer.
    Returns the stored tables (for the star) and their row counts."""
    counts = write_layer(cleaning.clean_layer(raw), target, CLEAN_LAYER, gate_clean)
    spark = session_of(raw)
    return read_layer(spark, target, CLEAN_LAYER, cleaning.CLEAN_TABLES), counts_frame(spark, counts)


def load_star(clean: Mapping[str, DataFrame], target: str, release: int | None = None) -> DataFrame:
    """Build the star from clean tables, write and gate it, and make it the star
    layer; returns its row counts. ``release`` numbers it, by default onwards from the last."""
    counts = write_layer(star.star_schema(clean), target, STAR_LAYER, lambda tables: gate_star(tables, clean), release)
    return counts_frame(session_of(clean), counts)


def session_of(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def clean_layer_job(raw: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Clean the raw tables, gate them and replace the clean layer; rows per
    clean table. The layer stays as it was when the gate fails."""
    return load_clean(raw, target)[1]


def star_schema_job(clean: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Build the star from clean tables, gate it and replace the star layer;
    rows per star table. The layer stays as it was when the gate fails."""
    return load_star(stored(clean), target)


def star_releases(spark: SparkSession, target: str) -> DataFrame:
    """Every readable release of the star: ``(release, table, is_current, n_rows)``."""
    found = releases(spark, target, STAR_LAYER)
    counts = [
        row_counts(one.read(spark, star.STAR_TABLES)).select(
            F.lit(one.number).alias("release"), "table", F.lit(one == found[-1]).alias("is_current"), "n_rows")
        for one in found
    ]
    empty = spark.createDataFrame([], "release int, table string, is_current boolean, n_rows bigint")
    return reduce(DataFrame.unionByName, counts, empty)


def warehouse_load(
    spark: SparkSession,
    paths: Mapping[str, str | None],
    target: str,
    fmt: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Full refresh: raw (unchecked) -> clean (gated) -> star (gated).

    A failed clean gate writes neither clean nor star; a failed star gate
    leaves the freshly written clean layer and the old star. Each layer is
    replaced in full, so a rerun gives identical tables. Returns rows per star
    table.
    """
    raw_ingest(spark, paths, target, fmt, multiline)
    raw = read_layer(spark, target, RAW_LAYER, RAW_TABLES)
    clean, _ = load_clean(raw, target)
    return load_star(clean, target)


def sales_report(wide: DataFrame) -> DataFrame:
    """KPIs, the wide quality report and price statistics as
    ``(section, metric, column, value)`` rows.

    The few rows are computed here over one persisted wide table, which is
    released before they are returned, so later queries read their sources anew."""
    wide = wide.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = _report_rows(wide)
        return wide.sparkSession.createDataFrame(report.collect(), report.schema)
    finally:
        wide.unpersist()


def _report_rows(wide: DataFrame) -> DataFrame:
    kpis = analytics.sales_kpis(wide)
    kpi_rows = kpis.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("metric"), F.lit("").alias("column"), F.col(k).cast("double").alias("value"))
                    for k in analytics.KPI_NAMES
                ]
            )
        )
    ).select(F.lit("kpi").alias("section"), "metric", "column", "value")
    quality_rows = analytics.wide_quality_report(wide).select(
        F.lit("quality").alias("section"), "metric", "column", "value"
    )
    stats = analytics.price_statistics(wide)
    price_rows = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.lit("price").alias("column"), F.col(f"price_{m}").alias("value"))
                    for m in ("mean", "median", "min", "max", "std")
                ]
            )
        )
    ).select(F.lit("price").alias("section"), "metric", "column", "value")
    return kpi_rows.unionByName(quality_rows).unionByName(price_rows)


def star_export_database(
    star_tables: Mapping[str, DataFrame],
    clean: Mapping[str, DataFrame],
    url: str,
    schema: str = "dwh",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Gate the star, then replace the rows of its six database tables
    (dimensions before the fact), keeping the table definitions. Returns
    ``(table, n_rows)`` counted back from the database."""
    tables = stored(star_tables)
    gate_star(tables, clean)
    for name in star.STAR_TABLES:
        write_jdbc_table(tables[name].drop(MONTH_COLUMN), url, schema, name, properties)
    spark = session_of(star_tables)
    return row_counts({name: read_jdbc_table(spark, url, schema, name, properties) for name in star.STAR_TABLES})


def csv_exports_load(spark: SparkSession, paths: Mapping[str, str | None], target: str) -> DataFrame:
    """Load CSV exports, each a file or a folder of files read in the order of their names, into the
    raw layer. Returns every record as ``(table, position, fields)``, positions counting from 1
    through all files of a table."""
    raw_ingest(spark, paths, target, "csv")
    raw = read_layer(spark, target, RAW_LAYER, RAW_TABLES)
    return reduce(DataFrame.unionByName, [
        raw[table].select(F.lit(table).alias("table"), F.col(ORD).alias("position"), F.array(*columns).alias("fields"))
        for table, columns in RAW_COLUMNS.items()])


SHAPE_SOURCES = ("orders", "order_items", "products", "product_category_translation", "order_payments")


def source_shapes(spark: SparkSession, paths: Mapping[str, str], fmt: str | None = None) -> DataFrame:
    """Rows and business columns of the five sales-report sources, read whole
    with inferred types."""
    parts = []
    for name in SHAPE_SOURCES:
        df = read_inferred(spark, paths[name], fmt)
        n_cols = len([c for c in df.columns if c != ORD])
        parts.append(
            df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
                F.lit(name).alias("table"), "n_rows", F.lit(n_cols).cast("int").alias("n_columns")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def raw_preview(raw_table: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in export order (a top-k, not a full sort)."""
    return raw_table.orderBy(F.col(ORD).asc()).limit(n)


def _merge(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on ``key``, keeping one ``key`` column. Rows without a key match nothing:
    matched with each other, they would multiply."""
    r = right.withColumnRenamed(key, "_merge_key")
    joined = left.join(r, left[key] == r["_merge_key"], how)
    return joined.drop("_merge_key")


def notebook_sales_flow(warehouse: Warehouse) -> DataFrame:
    """The exploratory notebook's flow, cell by cell, over the raw exports
    without cleaning: shapes after each read and merge, five-row previews, the
    merged payment totals and the KPIs (AOV from the rounded revenue, as the
    notebook computes it). Rows are ``(cell, step, metric, value, preview)``."""
    raw = warehouse.raw
    orders = raw["orders"].select(
        "order_id", "customer_id", "order_status",
        *[parse_timestamp(F.col(c)).alias(c) for c in cleaning.ORDER_TIMESTAMPS], ORD,
    )
    items = raw["order_items"].select(
        "order_id", parse_integral(F.col("order_item_id")).alias("order_item_id"), "product_id", "seller_id",
        parse_timestamp(F.col("shipping_limit_date")).alias("shipping_limit_date"),
        parse_number(F.col("price")).alias("price"), parse_number(F.col("freight_value")).alias("freight_value"), ORD,
    )
    products = raw["products"].drop(ORD)
    translation = raw["product_category_translation"].drop(ORD)
    payments = raw["order_payments"].select("order_id", parse_number(F.col("payment_value")).alias("payment_value"))

    # Uncleaned keys: rows without one match nothing in the merges, and grouping
    # skips NULL order ids.
    items_orders = _merge(items.drop(ORD), orders.drop(ORD), "order_id", "inner")
    products_t = _merge(products, translation, "product_category_name", "left")
    merged = _merge(items_orders, products_t, "product_id", "left")
    pay_totals = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(money_sum0(F.col("payment_value")).alias("payment_value"))
    )
    fact = _merge(merged, pay_totals, "order_id", "left").select(
        "*",
        is_delivered(F.col("order_status")).alias("is_delivered"),
        is_canceled(F.col("order_status")).alias("is_canceled"),
        on_time_strict(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias("is_on_time"),
    )

    def shape(cell: int, step: str, df: DataFrame) -> DataFrame:
        n_cols = len([c for c in df.columns if c != ORD])
        return df.agg(F.count(F.lit(1)).cast("double").alias("rows")).select(
            F.inline(
                F.array(
                    F.struct(F.lit("rows").alias("metric"), F.col("rows").alias("value")),
                    F.struct(F.lit("columns").alias("metric"), F.lit(float(n_cols)).alias("value")),
                )
            )
        ).select(F.lit(cell).alias("cell"), F.lit(step).alias("step"), "metric", "value", F.lit(None).cast("string").alias("preview"))

    def preview(cell: int, step: str, df: DataFrame, order_cols: list[str]) -> DataFrame:
        head = df.orderBy(*order_cols).limit(5)
        return head.select(
            F.lit(cell).alias("cell"), F.lit(step).alias("step"), F.lit("preview_row").alias("metric"),
            F.lit(None).cast("double").alias("value"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("preview"),
        )

    po = fact.groupBy("order_id").agg(
        F.sum(as_money(F.col("price"))).alias("_p"),
        F.sum(as_money(F.col("payment_value"))).alias("_r"),
        F.sum(as_money(F.col("freight_value"))).alias("_f"),
        F.max("is_canceled").alias("_c"), F.max("is_delivered").alias("_d"), F.max("is_on_time").alias("_o"),
    )
    k = po.agg(
        F.coalesce(F.sum("_p"), F.lit(0)).cast("double").alias("gmv"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("double").alias("total_freight"),
        F.count_if(F.col("_c")).alias("_nc"), F.count_if(F.col("_d")).alias("_nd"), F.count_if(F.col("_o")).alias("_no"),
    )
    kpi_cols = {
        "gmv": round_half_even(F.col("gmv")),
        "revenue": round_half_even(F.col("revenue")),
        "total_orders": F.col("total_orders").cast("double"),
        "cancellation_rate": round_half_even(percent(F.col("_nc"), F.col("total_orders"))),
        "on_time_delivery": round_half_even(percent(F.col("_no"), F.col("_nd"))),
        "aov": round_half_even(ratio(round_half_even(F.col("revenue")), F.col("total_orders"))),
        "total_freight": round_half_even(F.col("total_freight")),
    }
    kpi_rows = k.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), v.alias("value")) for n, v in kpi_cols.items()]))
    ).select(F.lit(9).alias("cell"), F.lit("kpis").alias("step"), "metric", "value", F.lit(None).cast("string").alias("preview"))

    parts = [
        shape(1, "orders", orders), preview(1, "orders", orders, [ORD]),
        shape(2, "order_items", items), preview(2, "order_items", items, [ORD]),
        shape(3, "items_with_orders", items_orders), preview(3, "items_with_orders", items_orders, ["order_id", "order_item_id"]),
        shape(4, "products", products), shape(4, "translation", translation),
        shape(5, "products_translated", products_t),
        shape(6, "items_orders_products", merged),
        shape(7, "payments", payments), shape(7, "payment_totals", pay_totals),
        shape(8, "with_payments", fact), preview(8, "with_payments", fact, ["order_id", "order_item_id"]),
        kpi_rows,
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
