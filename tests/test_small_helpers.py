"""Helpers on small rows: JSON files, paths, range and JSON tests, metrics with filters, unions."""

from strata.functions.strings import split_path
from strata.operators.marts import metric, metrics_by_grain
from strata.operators.relational import union_common
from strata.sources.files import read_json, write_json


def test_json_files(spark, tmp_path):
    df = spark.createDataFrame([(1, "a\nb", [1.5]), (2, None, []), (3, "", None)], "id INT, text STRING, xs ARRAY<DOUBLE>")
    write_json(df, str(tmp_path / "rows"))
    assert read_json(spark, str(tmp_path / "rows"), "id INT, text STRING, xs ARRAY<DOUBLE>").exceptAll(df).count() == 0
    (tmp_path / "one.json").write_text('[{"id": 1,\n "b": true}, {"id": 2}]')
    assert [tuple(r) for r in read_json(spark, str(tmp_path / "one.json"), multiline=True).select("id", "b").collect()] == [
        (1, True), (2, None)]


def test_paths(spark):
    paths = {"a/b/c.sql": ("a/b", "c.sql"), "c.sql": ("", "c.sql"), "/c": ("", "c"), "a/": ("a", ""), "": ("", "")}
    df = spark.createDataFrame([(p,) for p in paths], "p STRING")
    folder, name = split_path("p")
    assert {r.p: (r.d, r.n) for r in df.select("p", folder.alias("d"), name.alias("n")).collect()} == paths


def test_metrics_with_filters_and_expressions(spark):
    rows = [("2024-01-30", "a", 2, 10.0), ("2024-01-31", "a", 1, None), ("2024-02-01", "a", 3, 1.0), ("2024-02-01", "b", 9, 1.0),
            ("2024-02-02", "a", 1, 5.0), (None, "a", 1, 1.0)]
    df = spark.createDataFrame(rows, "day STRING, kind STRING, qty INT, price DOUBLE").selectExpr(
        "CAST(day AS TIMESTAMP_NTZ) AS at", "kind", "qty", "price")
    found = metrics_by_grain(df, "at", {"n": ("count", "1"), "sales": ("sum", "qty * price"), "mean": ("average", "price")},
                             grains=["month", "week"], where="kind = 'a'")
    assert {(r.grain, str(r.period_start), r.n, r.sales, r.mean) for r in found.collect()} == {
        ("month", "2024-01-01", 2, 20.0, 10.0), ("month", "2024-02-01", 2, 8.0, 3.0), ("week", "2024-01-29", 4, 28.0, 16 / 3)}
    one = metric(df.filter("at IS NOT NULL"), "at", "month", "qty * price", where="kind = 'a'", name="sales")
    assert {(str(r.period), r.sales) for r in one.collect()} == {("2024-01-01", 20.0), ("2024-02-01", 8.0)}


def test_union_of_shared_columns(spark):
    a, b = spark.createDataFrame([(1, 2)], "x INT, y INT"), spark.createDataFrame([(3, 4)], "z INT, x INT")
    both = union_common([a, b], "origin", ["a", "b"])
    assert sorted(map(tuple, both.collect())) == [(1, "a"), (4, "b")] and both.columns == ["x", "origin"]
