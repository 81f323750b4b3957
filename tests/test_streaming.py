"""Streams give the batch result for any file order, and resume after a stop."""

import os

from pyspark.sql import functions as F

from martstar import queries
from martstar.plans.model import Warehouse
from martstar.sources.raw import SOURCE_FILES
from martstar.streaming import jobs as streams
from martstar.streaming.changelog import append_batch, read_changes
from support import data_dir


def split(spark, table, folder, files=4):
    exported = spark.read.parquet(os.path.join(data_dir("sf0.001"), SOURCE_FILES[table] + ".parquet"))
    parts = []
    for i in range(files):
        path = os.path.join(folder, f"part{i}")
        exported.where(F.pmod(F.xxhash64("_ord"), F.lit(files)) == i).coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def feed(parts, stream_dir, upto):
    os.makedirs(stream_dir, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                dst = os.path.join(stream_dir, f"f{i}-{name}")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, name), dst)


def test_orders_merge_resumes_after_stop(spark, tmp_path):
    parts = split(spark, "orders", str(tmp_path / "parts"))
    # Feed the later-hashed files first, so low _ord lines arrive late.
    parts = list(reversed(parts))
    src, target, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    feed(parts, src, 2)
    streams.run(streams.orders_stream_merge(streams.read_raw_stream(spark, src, "orders", 1), target, ckpt))
    partial = streams.current_orders(spark, target).count()
    feed(parts, src, 4)
    streams.run(streams.orders_stream_merge(streams.read_raw_stream(spark, src, "orders", 1), target, ckpt))
    got = sorted(map(tuple, streams.current_orders(spark, target).drop("_ord").collect()), key=repr)
    expected = sorted(map(tuple, Warehouse.from_dir(spark, data_dir("sf0.001")).clean["orders"].collect()), key=repr)
    assert 0 < partial <= len(expected) and got == expected


def test_daily_counts_match_batch(spark, tmp_path):
    parts = split(spark, "orders", str(tmp_path / "parts"), 3)
    src = str(tmp_path / "in")
    feed(parts, src, 3)
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    streams.run(streams.daily_orders_stream(streams.read_raw_stream(spark, src, "orders", 1), target, ckpt))
    got = {r["purchase_date"]: (r["n_orders"], r["n_delivered"]) for r in streams.current_daily_orders(spark, target).collect()}
    clean = Warehouse.from_dir(spark, data_dir("sf0.001")).clean["orders"]
    exp = clean.where("order_purchase_timestamp is not null").groupBy(F.to_date("order_purchase_timestamp").alias("d")).agg(
        F.count("*").alias("n"), F.count_if(F.col("order_status") == "delivered").alias("k"))
    assert got == {r["d"]: (r["n"], r["k"]) for r in exp.collect()}


def test_fact_stream_matches_batch(spark, tmp_path):
    src = {}
    for t in ("orders", "order_items", "order_payments"):
        parts = split(spark, t, str(tmp_path / "parts" / t), 2)
        src[t] = str(tmp_path / "in" / t)
        feed(parts, src[t], 2)
    wh = Warehouse.from_dir(spark, data_dir("sf0.001"))
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    query = streams.fact_sales_stream(
        *(streams.read_raw_stream(spark, src[t], t, 1) for t in ("orders", "order_items", "order_payments")),
        wh.clean["products"], wh.clean["customers"], target, ckpt,
    )
    streams.run(query)
    got = sorted(map(tuple, streams.current_fact_sales(spark, target).collect()), key=repr)
    assert got == sorted(map(tuple, wh.fact.collect()), key=repr)


def test_replayed_batch_is_not_written_twice(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    target = str(tmp_path / "log")
    assert append_batch(df, target, 0) is True
    assert append_batch(df, target, 0) is False
    assert read_changes(spark, target, df.schema).count() == 1
