"""Column functions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ratelens.functions import scores, text
from tests.spark_hash import spark_hash


def test_python_hash_matches_spark(spark):
    samples = [None, "", "1", "12", "123", "1234", "12345", "100000000112345678", "é-ü", "1000000001",
               "x" * 37, "abé中"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {r.s: r.h for r in df.select("s", F.hash("s").alias("h")).collect()}
    assert got == {s: spark_hash(s) for s in samples}


def test_codes_and_tins(spark):
    rows = [("450",), ("00450",), ("123456",), (" 11 ",), ("",), (None,), ("G0123",)]
    df = spark.createDataFrame(rows, "c string").select(
        "c", text.pad_code("c").alias("pad"), text.normalize_code("c").alias("norm"),
        text.priced_code("c").alias("priced"))
    out = {r.c: (r.pad, r.norm, r.priced) for r in df.collect()}
    assert out["450"] == ("00450", "00450", "00450")
    assert out["123456"] == ("12345", "123456", "123456")  # the list pads or cuts; rates never cut
    assert out[" 11 "] == ("0 11 ", "00011", "00011")
    assert out[""] == ("00000", "00000", None)
    assert out[None] == (None, None, None)


def test_whole_numbers_and_decimals(spark):
    df = spark.createDataFrame([("01",), (" 11",), ("CSTM-00",), (None,), ("1.5",), ("-3",)], "s string")
    got = [r[0] for r in df.select(text.whole_number("s")).collect()]
    assert got == [1, 11, None, None, None, -3]
    df = spark.createDataFrame([("41.5",), ("N/A",), ("",), (None,), ("-87",), ("NaN",)], "s string")
    got = [r[0] for r in df.select(text.decimal_number("s")).collect()]
    assert got == [41.5, None, None, None, -87.0, None]


def test_compact_array_and_names(spark):
    df = spark.createDataFrame([("A", "", None, "Ann", "", "Lee"), (None, None, None, None, None, None)],
                               "a string, b string, c string, f string, m string, l string")
    r = df.select(text.compact_array("a", "b", "c").alias("arr"),
                  text.join_words("f", "m", "l").alias("full")).collect()
    assert r[0].arr == ["A"] and r[0].full == "Ann  Lee"
    assert r[1].arr == [] and r[1].full == ""


def test_split_braced_list(spark):
    df = spark.createDataFrame([("{A, B}",), ("A",), ("{}",), (None,), ("{A,,B }",)], "t string")
    got = [r[0] for r in df.select(text.split_braced_list("t")).collect()]
    assert got == [["A", "B"], ["A"], [], None, ["A", "B"]]


def test_geo_point(spark):
    df = spark.createDataFrame([(-87.5, 41.1234565), (None, 1.0), (0.0, -0.0000004)], "lon double, lat double")
    got = [r[0] for r in df.select(text.geo_point("lon", "lat")).collect()]
    assert got[0] == "SRID=4326;POINT(-87.500000 41.123457)"
    assert got[1] is None
    assert got[2] == "SRID=4326;POINT(0.000000 0.000000)"


@pytest.mark.parametrize("num,den,want", [(1, 8, "0.13"), (-1, 8, "-0.13"), (5, 1000, "0.01"),
                                          (4, 1000, "0.00"), (-5, 1000, "-0.01"), (10**15 + 5, 1000,
                                                                                   "1000000000000.01")])
def test_round_ratio_half_away_from_zero(spark, num, den, want):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    got = df.select(scores.round_ratio(F.col("n"), F.col("d"), 2, "decimal(20,2)")).collect()[0][0]
    assert got == decimal.Decimal(want)


def test_completed_years_and_months(spark):
    rows = [(dt.date(2020, 2, 29), dt.date(2021, 2, 28)), (dt.date(2020, 2, 29), dt.date(2021, 3, 1)),
            (dt.date(2027, 1, 1), dt.date(2025, 6, 1)), (None, dt.date(2025, 6, 1))]
    df = spark.createDataFrame(rows, "d date, a date")
    got = [tuple(r) for r in df.select(scores.completed_years("d", F.col("a")),
                                       scores.calendar_months("d", F.col("a"))).collect()]
    assert got == [(0, 12), (1, 13), (-1, -19), (None, None)]


def test_trunc_div_matches_sql_integer_division(spark):
    df = spark.createDataFrame([(1_500_000,), (-150_000,), (0,), (2_000_000_000,)], "p int")
    got = [r[0] for r in df.select(scores.trunc_div("p", 100000)).collect()]
    assert got == [15, -1, 0, 20000]


def test_sql_functions_agree_with_column_functions(spark):
    from ratelens.functions.sql_functions import register_sql_functions
    register_sql_functions(spark)
    rows = [(decimal.Decimal("8.5"), dt.date(2010, 11, 3), 3, dt.date(2020, 2, 29)),
            (None, dt.date(2027, 1, 1), 1, dt.date(2027, 1, 1)),
            (decimal.Decimal("0.0"), dt.date(2015, 6, 1), 12, None)]
    df = spark.createDataFrame(rows, "rating decimal(3,1), air date, season int, enrolled date")
    df.createOrReplaceTempView("score_samples")
    got = spark.sql("""SELECT impact_score(rating, air, DATE'2025-06-01') AS i, longevity_score(rating, season) AS l,
                              consistency_score(rating, CAST(7.25 AS DECIMAL(20,10))) AS c,
                              seniority(enrolled, DATE'2025-06-01') AS s FROM score_samples""").collect()
    want = df.select(
        scores.impact_score("rating", "air", "2025-06-01").alias("i"),
        scores.longevity_score("rating", "season").alias("l"),
        scores.consistency_score("rating", F.lit(725), F.lit(10)).alias("c"),
        scores.seniority("enrolled", "2025-06-01").alias("s")).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
