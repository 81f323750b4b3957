import datetime as dt

import pytest
from pyspark.sql import functions as F

from martstar.functions import (
    calendar_columns,
    elapsed_days,
    is_canceled,
    is_delivered,
    normalize_lower,
    normalize_upper,
    null_if_na,
    on_time,
    on_time_strict,
    parse_integral,
    parse_number,
    parse_timestamp,
    round_half_even,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("token", ["", "NA", "null", "N/A", "nan", "NULL", "None", "n/a", "<NA>", "#N/A", "NaN", "-nan"])
def test_na_tokens_become_null(spark, token):
    assert one(spark, null_if_na, token) is None


@pytest.mark.parametrize("text", [" ", " NA", "na ", "Null", "0"])
def test_other_text_is_kept(spark, text):
    assert one(spark, null_if_na, text) == text


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("   PORTO VELHO", "porto velho"),
        ("\r\nMaceió\t", "maceió"),
        ("óBIDOS ", "óbidos"),
        ("\x1eBoa  Vista\x1c", "boa  vista"),
        (None, None),
    ],
)
def test_city_is_stripped_and_lowered(spark, raw, expected):
    assert one(spark, normalize_lower, raw) == expected


def test_state_is_stripped_and_uppered(spark):
    assert one(spark, normalize_upper, "  sp  ") == "SP"


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("149.90", 149.9),
        ("3", 3.0),
        (" 45.00", 45.0),
        ("1e3", 1000.0),
        ("-12.90", -12.9),
        (".5", 0.5),
        ("0.125", 0.12),
        ("1.015", 1.01),
        ("0.545", 0.55),
        ("116.545", 116.54),
        ("-0.001", 0.0),
        # Made-up malformed values for the test.
        ("abc", None),
        ("12,50", None),
        ("R$ 35,00", None),
        ("inf", None),
        ("1d", None),
        ("0x1p3", None),
        ("5.", None),
        ("2kg", None),
        (None, None),
    ],
)
def test_parse_number(spark, raw, expected):
    assert one(spark, parse_number, raw) == expected


def test_negative_zero_is_removed(spark):
    value = one(spark, round_half_even, -0.001, "v double")
    assert value == 0.0 and str(value) == "0.0"


@pytest.mark.parametrize(
    "raw, expected",
    [("1", 1), ("01", 1), ("1.0", 1), ("3.0", 3), ("5.0", 5), ("4 ", 4), ("1e3", 1000), ("+7", 7), ("0", 0),
     ("2.5", None), ("x", None), ("cinco", None), ("99999999999999999999", None), (None, None),
     ("0E40", 0), ("-0.000e-9", 0), ("3.0000000000000000000000001", None), ("1200e-2", 12), ("-.5e1", -5), ("1e-1", None),
     ("9223372036854775807.0", 9223372036854775807), ("9.3e18", None), ("1e999999999999", None), ("0e999999999999", 0)],
)
def test_parse_integral(spark, raw, expected):
    assert one(spark, parse_integral, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2024-02-29 23:59:58", dt.datetime(2024, 2, 29, 23, 59, 58)),
        ("2019-06-05", dt.datetime(2019, 6, 5)),
        ("2019-06-05 04:03:02.5", dt.datetime(2019, 6, 5, 4, 3, 2, 500000)),
        ("2020-02-30 08:15:00", None),
        ("2021-13-01 00:00:00", None),
        ("31/12/2020 10:00", None),
        ("not-a-date", None),
        (" 2019-06-05", None),
        ("2019-06-05T04:03:02", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, raw, expected):
    assert one(spark, parse_timestamp, raw) == expected


def test_parse_timestamp_is_naive(spark):
    df = spark.createDataFrame([("2019-06-05 04:03:02",)], "v string").select(parse_timestamp(F.col("v")).alias("t"))
    assert df.schema["t"].dataType.simpleString() == "timestamp_ntz"


@pytest.mark.parametrize(
    "start, end, days",
    [
        ("2024-02-28 12:00:00", "2024-03-01 12:00:00", 2),
        ("2024-05-06 07:30:00", "2024-05-13 07:29:59", 6),
        ("2023-12-31 23:59:59", "2024-01-01 00:00:00", 0),
        ("2024-01-01 00:00:00", "2023-12-31 23:59:59", -1),
        ("2024-05-09 07:30:00", "2024-05-06 07:30:00", -3),
        (None, "2024-05-06 07:30:00", None),
    ],
)
def test_elapsed_days_floor(spark, start, end, days):
    df = spark.createDataFrame([(start, end)], "a string, b string").select(
        elapsed_days(parse_timestamp(F.col("a")), parse_timestamp(F.col("b"))).alias("d")
    )
    assert df.first()["d"] == days


@pytest.mark.parametrize(
    "day, parts",
    [
        # ISO weeks at the turn of a year belong to the year that holds their Thursday.
        (dt.date(2024, 12, 30), (2024, 4, 12, "December", 1, 0, "Monday", False)),
        (dt.date(2021, 1, 3), (2021, 1, 1, "January", 53, 6, "Sunday", True)),
        (dt.date(2020, 2, 29), (2020, 1, 2, "February", 9, 5, "Saturday", True)),
        (dt.date(2022, 10, 6), (2022, 4, 10, "October", 40, 3, "Thursday", False)),
        (None, (None,) * 8),
    ],
)
def test_calendar_parts(spark, day, parts):
    df = spark.createDataFrame([(day,)], "d date").select(*calendar_columns(F.col("d")))
    assert tuple(df.first()) == parts


@pytest.mark.parametrize(
    "status, delivered, canceled",
    [("delivered", True, False), ("canceled", False, True), ("unavailable", False, True),
     ("Delivered", False, False), ("delivered ", False, False), ("CANCELED", False, False), (None, False, False)],
)
def test_status_flags(spark, status, delivered, canceled):
    row = spark.createDataFrame([(status,)], "s string").select(
        is_delivered(F.col("s")).alias("d"), is_canceled(F.col("s")).alias("c")
    ).first()
    assert (row["d"], row["c"]) == (delivered, canceled)


@pytest.mark.parametrize(
    "delivered, estimated, nullable, strict",
    [
        ("2024-03-04 18:45:00", "2024-03-04 18:45:00", True, True),
        ("2024-03-04 18:45:01", "2024-03-04 18:45:00", False, False),
        ("2024-02-29 09:00:00", "2024-03-04", True, True),
        ("2024-03-04 00:00:01", "2024-03-04", False, False),
        ("2024-03-04 18:45:00", None, None, False),
        (None, None, None, False),
    ],
)
def test_on_time_flags(spark, delivered, estimated, nullable, strict):
    df = spark.createDataFrame([(delivered, estimated)], "a string, b string").select(
        parse_timestamp(F.col("a")).alias("a"), parse_timestamp(F.col("b")).alias("b")
    )
    row = df.select(on_time(F.col("a"), F.col("b")).alias("n"), on_time_strict(F.col("a"), F.col("b")).alias("s")).first()
    assert (row["n"], row["s"]) == (nullable, strict)


NUMBER_CASES = ["149.90", " 45.00", "1e3", "-0.001", "0.125", "abc", "12,50", "5.", None, "3.0", "01", "2.5", "cinco", "4 "]
TIME_CASES = ["2019-06-05 04:03:02", "2019-06-05", "2020-02-30 08:15:00", "31/12/2020 10:00", " 2019-06-05", None]
TEXT_CASES = ["   PORTO VELHO", "\r\nMaceió\t", "\x1cX\x1f", None, " "]


@pytest.mark.parametrize("fn, cases", [
    (parse_number, NUMBER_CASES), (parse_integral, NUMBER_CASES), (parse_timestamp, TIME_CASES),
    (normalize_lower, TEXT_CASES), (normalize_upper, TEXT_CASES),
])
def test_name_and_column_forms_agree(spark, fn, cases):
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    rows = df.select(fn("v").alias("by_name"), fn(F.col("v")).alias("by_column")).collect()
    assert all(r["by_name"] == r["by_column"] for r in rows)
