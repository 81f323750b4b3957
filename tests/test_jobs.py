"""Layer jobs: writes, gates, reruns and the database export."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from martstar.plans import jobs
from martstar.sources.raw import RAW_TABLES, SOURCE_FILES, source_paths
from support import data_dir

STAR = ("dim_date", "dim_customer", "dim_product", "dim_seller", "dim_order", "fact_sales")


def test_source_shapes_and_preview(spark):
    shapes = {r["table"]: (r["n_rows"], r["n_columns"]) for r in jobs.source_shapes(spark, source_paths(data_dir("sf0.001"))).collect()}
    assert shapes["orders"][1] == 8 and shapes["product_category_translation"][1] == 2
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), SOURCE_FILES["order_items"] + ".parquet"))
    preview = jobs.raw_preview(raw).collect()
    assert [r["_ord"] for r in preview] == sorted(r["_ord"] for r in raw.orderBy("_ord").limit(5).collect())


def test_notebook_flow_shapes_match_a_direct_count(spark):
    from martstar.plans.model import Warehouse
    from support import duck_connection

    source = data_dir("sf0.001")
    rows = jobs.notebook_sales_flow(Warehouse.from_dir(spark, source)).collect()
    shapes = {(r["step"], r["metric"]): r["value"] for r in rows if r["metric"] in ("rows", "columns")}
    con = duck_connection(source)
    na = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"

    def key(col):
        return f"CASE WHEN {col} IN {na} THEN NULL ELSE {col} END"

    direct = con.sql(
        f"SELECT count(*) FROM raw_order_items i JOIN raw_orders o ON {key('i.order_id')} IS NOT DISTINCT FROM {key('o.order_id')}"
    ).fetchall()[0][0]
    assert shapes[("items_with_orders", "rows")] == direct
    assert shapes[("orders", "rows")] == con.sql("SELECT count(*) FROM raw_orders").fetchall()[0][0]
    assert shapes[("with_payments", "rows")] == shapes[("items_orders_products", "rows")]
    kpis = {r["metric"]: r["value"] for r in rows if r["step"] == "kpis"}
    assert set(kpis) == {"gmv", "revenue", "total_orders", "cancellation_rate", "on_time_delivery", "aov", "total_freight"}
    previews = [r for r in rows if r["metric"] == "preview_row"]
    assert len([r for r in previews if r["step"] == "order_items"]) == 5


def test_csv_exports_count_through_their_files(spark, tmp_path):
    # Made-up exports: the first file is the smallest, and values hold line breaks, quotes and backslashes.
    folder = tmp_path / "raw_sellers.csv"
    folder.mkdir()
    header = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
    (folder / "a.csv").write_text(header + 'S-1,007,"vila\n ""nova"", alta",AC\n')
    (folder / "b.csv").write_text(header + "".join(f"S-{at},,\\n{at},RO\n" for at in range(2, 2002)))
    (folder / "c.csv").write_text(header + 'S-2002,"",NA," "\n')
    paths = {table: None for table in RAW_TABLES} | {"sellers": str(folder)}
    rows = jobs.csv_exports_load(spark, paths, str(tmp_path / "wh")).orderBy("position").collect()
    assert [row["position"] for row in rows] == list(range(1, 2003))
    assert [row["fields"][0] for row in rows] == [f"S-{at}" for at in range(1, 2003)]
    assert rows[0]["fields"] == ["S-1", "007", 'vila\n "nova", alta', "AC"]
    assert rows[1]["fields"] == ["S-2", None, "\\n2", "RO"] and rows[-1]["fields"] == ["S-2002", None, None, " "]
