"""Streaming versions of the cleaning and fact jobs.

Raw exports arrive as files in any order and batch size; late lines (low
``_ord`` arriving after higher ones) must still win. Each job:

* keeps its state in Spark's state store or in batch-keyed changelogs under a
  shared folder, next to the streaming checkpoint, so a stopped query resumes
  where it committed and a replayed batch is not written twice;
* exposes the current table as a read over its changelog
  (``current_*`` functions), equal to the batch job over all rows seen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martstar.functions import day_of, is_delivered, parse_timestamp
from martstar.operators.relational import require_present
from martstar.plans import cleaning, star
from martstar.sources.fs import join_path
from martstar.sources.raw import ORD, RAW_COLUMNS, as_raw_text, raw_schema
from martstar.streaming.changelog import (
    BATCH_COL,
    append_batch,
    latest_per_key,
    newest_row_per_key,
    read_changes,
)

AVAILABLE_NOW = {"availableNow": True}


def read_raw_stream(
    spark: SparkSession,
    path: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A raw export folder read as a stream of Parquet files, NA tokens to NULL."""
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_raw_text(reader.parquet(path), table)


def keep_first_stream(parsed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the row with the lowest ``_ord`` seen so far, held in the state
    store. Partial aggregation runs before the shuffle, so a hot key costs one
    row per task and batch."""
    value_cols = [c for c in columns if c not in keys]
    row = F.struct(*[F.col(c) for c in value_cols])
    agg = parsed.groupBy(*keys).agg(F.min_by(row, F.col(ORD)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def start_upsert(stream: DataFrame, target: str, checkpoint: str, trigger: Mapping[str, object]) -> StreamingQuery:
    """Write each micro-batch's updated rows to the changelog at ``target``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, target, batch_id)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**trigger)
        .start()
    )


ORDER_STREAM_COLUMNS = ("order_id", "customer_id", "order_status", *cleaning.ORDER_TIMESTAMPS, ORD)
ITEM_STREAM_COLUMNS = (*cleaning.ITEM_COLUMNS, ORD)


def _parsed_orders(raw: DataFrame) -> DataFrame:
    return require_present(raw, "order_id", "customer_id").select(
        "order_id", "customer_id", "order_status",
        *[parse_timestamp(F.col(c)).alias(c) for c in cleaning.ORDER_TIMESTAMPS], ORD,
    )


def orders_stream_merge(stream: DataFrame, target: str, checkpoint: str, trigger: Mapping[str, object] = AVAILABLE_NOW) -> StreamingQuery:
    """Upsert clean orders by ``order_id``: a new order is inserted, a lower
    ``_ord`` replaces the kept row, a higher one changes nothing."""
    merged = keep_first_stream(_parsed_orders(stream), ["order_id"], ORDER_STREAM_COLUMNS)
    return start_upsert(merged, target, checkpoint, trigger)


def order_items_stream_clean(stream: DataFrame, target: str, checkpoint: str, trigger: Mapping[str, object] = AVAILABLE_NOW) -> StreamingQuery:
    """Upsert clean order items by (order_id, parsed order_item_id)."""
    kept = keep_first_stream(cleaning.parse_order_items(stream), list(cleaning.ITEM_KEYS), ITEM_STREAM_COLUMNS)
    return start_upsert(kept, target, checkpoint, trigger)


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The merged clean orders table (with the kept row's ``_ord``)."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ("order_id", "customer_id", "order_status")]
        + [T.StructField(c, T.TimestampNTZType()) for c in cleaning.ORDER_TIMESTAMPS]
        + [T.StructField(ORD, T.LongType())]
    )
    return newest_row_per_key(read_changes(spark, target, schema), ["order_id"]).select(*ORDER_STREAM_COLUMNS)


def current_items(spark: SparkSession, target: str) -> DataFrame:
    """The merged clean order items table (with the kept row's ``_ord``)."""
    schema = T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("order_item_id", T.LongType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("seller_id", T.StringType()),
            T.StructField("shipping_limit_date", T.TimestampNTZType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("freight_value", T.DoubleType()),
            T.StructField(ORD, T.LongType()),
        ]
    )
    return newest_row_per_key(read_changes(spark, target, schema), list(cleaning.ITEM_KEYS)).select(*ITEM_STREAM_COLUMNS)


ORDER_DAY_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("delivered", T.BooleanType()),
    ]
)


def daily_orders_stream(stream: DataFrame, target: str, checkpoint: str, trigger: Mapping[str, object] = AVAILABLE_NOW) -> StreamingQuery:
    """Keep the day and delivery of every clean order current, from which the
    orders of each day are counted. A late line that replaces an order's row
    moves the order to its own day."""
    slim = require_present(stream, "order_id", "customer_id").select(
        "order_id",
        day_of(parse_timestamp("order_purchase_timestamp")).alias("purchase_date"),
        is_delivered(F.col("order_status")).alias("delivered"),
        ORD,
    )
    return start_upsert(keep_first_stream(slim, ["order_id"], ORDER_DAY_SCHEMA.names), target, checkpoint, trigger)


def current_daily_orders(spark: SparkSession, target: str) -> DataFrame:
    """Per purchase day: the running clean-order and delivered counts."""
    orders = newest_row_per_key(read_changes(spark, target, ORDER_DAY_SCHEMA), ["order_id"])
    return orders.where(F.col("purchase_date").isNotNull()).groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("delivered")).alias("n_delivered")
    )


FACT_SOURCES = ("orders", "order_items", "order_payments")
MARKER = "_marker"


def _landing_schema(name: str) -> T.StructType:
    return T.StructType(list(raw_schema(name).fields) + [T.StructField("bucket", T.IntegerType())])


def _bucket(col: str, n: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def fact_sales_stream(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Mapping[str, object] = AVAILABLE_NOW,
    buckets: int = 64,
) -> StreamingQuery:
    """Keep the sales fact current while orders, items and payments stream in.

    Each batch lands its raw rows (bucketed by ``order_id`` so later batches
    read only the buckets they touch), then re-derives the fact rows of every
    order it touched from all rows landed so far, and writes them with a
    marker row per order. The current fact is, per order, the rows of the
    latest batch that touched it, so an order whose rows drop out of the fact
    is replaced by nothing.
    """
    spark = orders.sparkSession
    tagged = [
        s.withColumn("_src", F.lit(name)) for name, s in zip(FACT_SOURCES, (orders, items, payments))
    ]
    union = tagged[0].unionByName(tagged[1], allowMissingColumns=True).unionByName(tagged[2], allowMissingColumns=True)
    d_product = star.dim_product(products).select("product_id").distinct().persist()
    d_customer = star.dim_customer(customers).select("customer_id").distinct().persist()
    landing = join_path(target, "_landing")
    facts = join_path(target, "fact")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A batch of few files comes in few partitions. Dealt by bucket, all cores share its work
        # and each bucket gets one file.
        batch = batch.withColumn("bucket", _bucket("order_id", buckets)).repartition("bucket").persist()
        try:
            for name in FACT_SOURCES:
                part = batch.where(F.col("_src") == name).select(*RAW_COLUMNS[name], ORD, "bucket")
                append_batch(part, join_path(landing, name), batch_id, ["bucket"])
            # Dealt by order once, for all the joins below.
            touched = (batch.select("order_id", "bucket").where(F.col("order_id").isNotNull()).distinct()
                       .repartition("order_id").persist())
            # At most ``buckets`` small integers reach the driver.
            hot = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
            if hot:
                landed = {}
                for name in FACT_SOURCES:
                    rows = read_changes(spark, join_path(landing, name), _landing_schema(name))
                    rows = rows.where(F.col("bucket").isin(hot))
                    landed[name] = rows.join(touched.select("order_id"), "order_id", "left_semi").drop(BATCH_COL, "bucket")
                fact = star.fact_sales(
                    cleaning.clean_orders(landed["orders"]),
                    cleaning.clean_order_items(landed["order_items"]),
                    cleaning.clean_order_payments(landed["order_payments"]),
                    d_product,
                    d_customer,
                ).withColumn(MARKER, F.lit(False))
                markers = touched.select("order_id").withColumn(MARKER, F.lit(True))
                append_batch(fact.unionByName(markers, allowMissingColumns=True), facts, batch_id)
            touched.unpersist()
        finally:
            batch.unpersist()

    return (
        union.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**trigger)
        .start()
    )


def current_fact_sales(spark: SparkSession, target: str) -> DataFrame:
    """The current fact: per order, the rows of the latest batch touching it."""
    schema = T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("order_item_id", T.LongType()),
            T.StructField("date_id", T.DateType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("seller_id", T.StringType()),
            T.StructField("item_price", T.DoubleType()),
            T.StructField("freight_value", T.DoubleType()),
            T.StructField("payment_value_allocated", T.DoubleType()),
            T.StructField("is_delivered", T.BooleanType()),
            T.StructField("is_canceled", T.BooleanType()),
            T.StructField("is_on_time", T.BooleanType()),
            T.StructField("order_item_count", T.LongType()),
            T.StructField("payment_type", T.StringType()),
            T.StructField("payment_installments", T.LongType()),
            T.StructField(MARKER, T.BooleanType()),
        ]
    )
    changes = read_changes(spark, join_path(target, "fact"), schema)
    current = latest_per_key(changes, ["order_id"]).dropDuplicates(["order_id", "order_item_id", MARKER])
    return current.where(~F.col(MARKER)).select(*star.FACT_COLUMNS)


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    _run(query)
