"""Small cases for the column functions and helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import dates, hashing, strings
from strata.operators.relational import drop_nulls, fill_nulls, listagg, promote_header


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("second,want", [("2019-12-27", -1), ("2020-01-02", 0), ("2020-01-06", 1), (None, None)])
def test_week_boundaries_crossed(spark, second, want):
    ts = None if second is None else dt.datetime.fromisoformat(second)
    got = _one(spark, dates.datediff("a", "b", "week"), "a timestamp_ntz, b timestamp_ntz",
               (dt.datetime(2019, 12, 31), ts))
    assert got == want


def test_datediff_other_parts(spark):
    a, b = dt.datetime(2018, 12, 31, 23, 59, 59), dt.datetime(2019, 1, 1, 0, 0, 1)
    for part, want in [("year", 1), ("quarter", 1), ("month", 1), ("day", 1), ("hour", 1), ("minute", 1),
                       ("second", 2)]:
        assert _one(spark, dates.datediff("a", "b", part), "a timestamp_ntz, b timestamp_ntz", (a, b)) == want


@pytest.mark.parametrize("part,n,want", [("hour", 1, dt.datetime(2018, 1, 1, 1)), ("day", 1, dt.datetime(2018, 1, 2)),
                                         ("month", 1, dt.datetime(2018, 2, 1)), ("year", 1, dt.datetime(2019, 1, 1))])
def test_dateadd(spark, part, n, want):
    got = _one(spark, dates.dateadd(part, n, "t"), "t timestamp_ntz", (dt.datetime(2018, 1, 1),))
    assert got == want
    assert _one(spark, dates.dateadd(part, n, "t"), "t timestamp_ntz", (None,)) is None


@pytest.mark.parametrize("part,want", [("month", dt.date(2018, 1, 31)), ("quarter", dt.date(2018, 3, 31)),
                                       ("year", dt.date(2018, 12, 31))])
def test_last_day(spark, part, want):
    assert _one(spark, dates.last_day_of("d", part), "d date", (dt.date(2018, 1, 2),)) == want


def test_split_part_is_literal(spark):
    row = ("a.b|c.d|e",)
    assert _one(spark, strings.split_part("s", "|", 2), "s string", row) == "c.d"
    assert _one(spark, strings.split_part("s", ".", -1), "s string", row) == "d|e"


def test_md5_of_empty_text_and_null(spark):
    assert _one(spark, hashing.md5_text("s"), "s string", ("",)) == "d41d8cd98f00b204e9800998ecf8427e"
    assert _one(spark, hashing.md5_text("s"), "s string", (None,)) is None
    key = _one(spark, hashing.surrogate_key(["a", "b"]), "a string, b string", ("x", None))
    assert key == _one(spark, F.md5(F.lit("x|")), "a string", ("x",))


def test_position_right_and_case(spark):
    assert _one(spark, strings.position("b", "s"), "s string", ("abc",)) == 2
    assert _one(spark, strings.position("z", "s"), "s string", ("abc",)) == 0
    assert _one(spark, strings.right("s", 2), "s string", ("abc",)) == "bc"
    assert _one(spark, strings.name_case("s"), "s string", ("  hONDA   motor ",)) == "Honda Motor"


def test_listagg_groups(spark):
    rows = [(1, "kite", 4), (1, "oar", 9), (2, "fig", 8), (2, "elm", 5), (2, "ash", 6), (7, "dup", 1), (7, "dup", 1)]
    df = spark.createDataFrame(rows, "g int, s string, o int")
    got = {r.g: r.listagg for r in listagg(df, ["g"], "s", " + ", order=["o"]).collect()}
    assert got == {1: "kite + oar", 2: "elm + ash + fig", 7: "dup + dup"}
    short = {r.g: r.listagg for r in listagg(df, ["g"], "s", ",", order=["o"], limit=2).collect()}
    assert short[2] == "elm,ash"


def test_null_handling(spark):
    rows = [(i, None if i % 4 == 0 else f"s{i}", None if i % 6 == 0 else i / 2) for i in range(1, 25)]
    df = spark.createDataFrame(rows, "id int, label string, weight double")
    filled = [3 - (i % 4 == 0) - (i % 6 == 0) for i in range(1, 25)]
    assert drop_nulls(df).count() == filled.count(3)
    assert drop_nulls(df, thresh=2).count() == sum(n >= 2 for n in filled)
    assert drop_nulls(df, subset=["label"]).count() == 18
    assert fill_nulls(df, 0, ["weight"]).filter("weight = 0").count() == 4


def test_promote_header(spark):
    grid = spark.createDataFrame([(0, "date", "team"), (1, "01-02-2020", "A"), (2, "03-02-2020", "B")],
                                 "row_id int, c1 string, c2 string")
    out = promote_header(grid, "row_id")
    assert out.columns == ["date", "team"] and out.count() == 2
