"""Raw export tables: declared columns, file names and text-preserving readers.

Every business column of a raw table is text exactly as exported; ``_ord`` is
the row's position in the export and decides which duplicate is kept later.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martstar.functions.text import null_if_na_sql
from martstar.sources.fs import join_path, path_exists, shared_dir

log = logging.getLogger(__name__)

ORD = "_ord"

# Business columns of each raw table, in export order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ),
    "order_payments": (
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value",
    ),
    "customers": (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ),
    "products": (
        "product_id", "product_category_name", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
        "product_photos_qty",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "product_category_translation": (
        "product_category_name", "product_category_name_english",
    ),
    "order_reviews": (
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ),
}

# Export file stem of each raw table.
SOURCE_FILES: dict[str, str] = {
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "order_payments": "raw_order_payments",
    "customers": "raw_customers",
    "products": "raw_products",
    "sellers": "raw_sellers",
    "product_category_translation": "raw_category_translation",
    "order_reviews": "raw_order_reviews",
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

def raw_schema(table: str) -> T.StructType:
    """All business columns as nullable text, plus ``_ord`` as bigint."""
    fields = [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]]
    return T.StructType(fields + [T.StructField(ORD, T.LongType(), True)])


def source_paths(source_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """The export path of each raw table inside ``source_dir``."""
    base = source_dir.rstrip("/")
    return {t: f"{base}/{stem}.{fmt}" for t, stem in SOURCE_FILES.items()}


def find_sources(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """The export of each raw table in ``source_dir``: Parquet, or CSV where only that exists."""
    parquet, csv = source_paths(source_dir), source_paths(source_dir, "csv")
    return {t: find_source(spark, parquet[t], csv[t]) for t in SOURCE_FILES}


def find_source(spark: SparkSession, path: str, other: str) -> str:
    """``other`` if only that exists, else ``path``."""
    return other if not path_exists(spark, path) and path_exists(spark, other) else path


def _format(path: str, fmt: str | None) -> str:
    return fmt or ("csv" if path.rstrip("/").lower().endswith((".csv", ".csv.gz")) else "parquet")


def as_raw_text(df: DataFrame, table: str) -> DataFrame:
    """Project a loaded export onto its declared columns; NA tokens become NULL.

    Columns absent from the export are added as NULL text, extra columns are
    dropped, and every other value is kept byte for byte.
    """
    present_cols = set(df.columns)
    exprs = [
        null_if_na_sql(name) if name in present_cols else f"CAST(NULL AS STRING) AS `{name}`"
        for name in RAW_COLUMNS[table]
    ]
    if ORD in present_cols:
        exprs.append(f"CAST(`{ORD}` AS BIGINT) AS `{ORD}`")
    return df.selectExpr(*exprs)


def number_rows(df: DataFrame) -> DataFrame:
    """Number the rows of a file source from 1 in ``_ord``, by file name, then by place in the file.

    Rows are stored once with the part of the file they came from, so that reading a file in other
    parts later can't change their numbers. Parts are counted, and each row gets the sum of the parts
    before its own plus its place there. Only one row for each part ever meets in one task."""
    spark = df.sparkSession
    path = join_path(shared_dir(spark), "martstar-exports", uuid.uuid4().hex)
    df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
              F.monotonically_increasing_id().alias("_row")).write.parquet(path)
    rows = spark.read.parquet(path)
    parts = rows.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("_file", "_block", (before - F.col("_first") + 1).alias("_offset"))
    return rows.join(F.broadcast(offsets), ["_file", "_block"]).select(
        *df.columns, (F.col("_row") + F.col("_offset")).alias(ORD))


def empty_raw(spark: SparkSession, table: str) -> DataFrame:
    """An empty raw table with the declared columns."""
    return spark.createDataFrame([], raw_schema(table))


def read_raw(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read one export as a raw text table. Without ``fmt`` the name of the export tells its format.

    Parquet is read as stored. CSV is read by header with every column as
    text and doubled quotes as the escape, and its rows are numbered unless the
    export does so itself. Values may hold quoted line breaks, so a file can't be
    split across tasks; pass ``multiline=False`` for large files without any.
    """
    fmt = _format(path, fmt)
    if fmt == "parquet":
        # The declared schema binds columns by name and spares a footer read
        # per file while planning.
        df = spark.read.schema(raw_schema(table)).parquet(path)
    elif fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", multiline)
            .option("encoding", "UTF-8")
            .csv(path)
        )
        if ORD not in df.columns:
            df = number_rows(df)
    else:
        raise ValueError(f"unsupported raw format: {fmt}")
    return as_raw_text(df, table)


def read_raw_tables(
    spark: SparkSession,
    paths: Mapping[str, str | None],
    fmt: str | None = None,
    multiline: bool = True,
    tables: tuple[str, ...] = RAW_TABLES,
) -> dict[str, DataFrame]:
    """Read the raw tables (all eight by default); an absent or unset source
    gives an empty table."""
    out: dict[str, DataFrame] = {}
    for table in tables:
        path = paths.get(table)
        if path is None or not path_exists(spark, path):
            log.warning("source for %s not found (%s); loading it as an empty table", table, path)
            out[table] = empty_raw(spark, table)
        else:
            out[table] = read_raw(spark, path, table, fmt, multiline)
    return out


def read_inferred(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read an export with inferred column types (parquet keeps its own types)."""
    fmt = _format(path, fmt)
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", True)
            .option("escape", '"')
            .option("multiLine", True)
            .csv(path)
        )
    return spark.read.format(fmt).load(path)
