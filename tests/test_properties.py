"""Parsers against a plain-Python statement of the same rules, on random text,
and aggregates that must not depend on the partition count."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martstar import queries
from martstar.functions import normalize_lower, parse_integral, parse_number, parse_timestamp
from support import data_dir, diff_rows

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?")


def number_of(text):
    if text is None:
        return None
    core = text.strip(WS)
    return float(core) if NUMBER.fullmatch(core) else None


def expected_number(text):
    v = number_of(text)
    if v is None or math.isinf(v):
        return None if v is None else v
    return round(v * 100) / 100 + 0.0


def expected_integral(text):
    v = number_of(text)
    if v is None:
        return None
    core = text.strip(WS)
    if re.fullmatch(r"[+-]?[0-9]+", core):
        n = int(core)
        if -(2**63) <= n < 2**63:
            return n
    if math.isfinite(v) and v == math.floor(v) and abs(v) < 9.2e18:
        return int(v)
    return None


def expected_timestamp(text):
    if text is None or not STAMP.fullmatch(text):
        return None
    try:
        if len(text) == 10:
            return dt.datetime.strptime(text, "%Y-%m-%d")
        head, _, frac = text.partition(".")
        value = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
        return value.replace(microsecond=int((frac + "000000")[:6])) if frac else value
    except ValueError:
        return None


numberish = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,4}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?[ \t ]?\Z"),
    st.text(alphabet="0123456789.,+-eE xabc\t", max_size=8),
)
stampish = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, h, mi, s, frac, sep: f"{y:04d}-{m:02d}-{d:02d}" + (f"{sep}{h:02d}:{mi:02d}:{s:02d}{frac}" if sep else ""),
        st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 60), st.integers(0, 61), st.sampled_from(["", ".5", ".123456"]), st.sampled_from(["", " ", "T"]),
    ),
    st.text(alphabet="0123456789-: /", max_size=19),
)
RELAXED = settings(max_examples=3, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


@RELAXED
@given(st.lists(numberish, min_size=200, max_size=200))
def test_numbers_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", parse_number("v").alias("n"), parse_integral("v").alias("i")).collect()
    for r in rows:
        assert r["n"] == expected_number(r["v"]), r["v"]
        assert r["i"] == expected_integral(r["v"]), r["v"]


@RELAXED
@given(st.lists(stampish, min_size=200, max_size=200))
def test_timestamps_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", parse_timestamp("v").alias("t")).collect():
        assert r["t"] == expected_timestamp(r["v"]), r["v"]


@RELAXED
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n 　\x1caBcÇãX", max_size=8)), min_size=100, max_size=100))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", normalize_lower("v").alias("s")).collect():
        assert r["s"] == (None if r["v"] is None else r["v"].strip().lower()), repr(r["v"])


def test_aggregates_do_not_depend_on_partition_count(spark):
    source = data_dir("sf0.01")
    names = ["sales_kpis", "daily_sales", "seller_performance", "payment_type_mix"]
    base = {n: [tuple(r) for r in getattr(queries, n)(spark, source).collect()] for n in names}
    for parts in ("1", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            for n in names:
                again = [tuple(r) for r in getattr(queries, n)(spark, source).collect()]
                assert not diff_rows(again, base[n], rel=0.0), n
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
