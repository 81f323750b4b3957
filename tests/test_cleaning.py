"""Cleaner behaviour on small raw tables (all rows made up for the tests)."""

import datetime as dt
from martstar.sources.raw import as_raw_text, read_raw


def collected(df, key):
    return {row[key]: row for row in df.collect()}


def test_missing_value_tokens_and_absent_columns(spark):
    exported = spark.createDataFrame([("A-1", "null", "null ", 8)], "order_id string, order_status string, customer_id string, _ord long")
    out = as_raw_text(exported, "orders").first()
    assert (out["order_status"], out["customer_id"], out["order_approved_at"], out["_ord"]) == (None, "null ", None, 8)


def test_csv_rows_follow_file_names_and_keep_line_breaks(spark, tmp_path):
    header = "review_id,order_id,review_comment_message\n"
    (tmp_path / "part-1.csv").write_text(header + 'E-1,early,"good\nand quick"\n')
    (tmp_path / "part-2.csv").write_text(header + "".join(f"E-{i},late,fine\n" for i in range(1, 3000)))
    reviews = read_raw(spark, str(tmp_path), "order_reviews", "csv")
    assert reviews.count() == 3000
    first = reviews.where("review_id = 'E-1'").orderBy("_ord").first()
    assert (first["order_id"], first["review_comment_message"]) == ("early", "good\nand quick")
