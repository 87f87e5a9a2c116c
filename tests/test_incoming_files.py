"""Tables over files that keep arriving, with new columns and new folders, and values on web pages."""

import pytest

from strata.functions.html import html_value
from strata.plans.dealer import page_prices
from strata.plans.taxi import monthly_file_report
from strata.streaming.jobs import land_files


def test_landed_table_gains_columns(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    files = lambda: sorted(str(p) for p in (tmp_path / "out" / "table").rglob("*.parquet"))
    spark.createDataFrame([], "a INT").write.parquet(source)
    assert land_files(spark, source, "a INT", root).columns == ["a"]
    spark.createDataFrame([(1,), (1,), (None,)], "a INT").write.mode("append").parquet(source)
    assert sorted(land_files(spark, source, "a INT", root).collect(), key=str) == [(1,), (1,), (None,)]
    first = files()
    # A column that no file has yet is in the table already.
    assert {tuple(r) for r in land_files(spark, source, "a INT, b STRING", root).collect()} == {(1, None), (None, None)}
    assert files() == first
    spark.createDataFrame([(2, "x")], "a INT, b STRING").write.mode("append").parquet(source)
    wide = land_files(spark, source, "a INT, b STRING", root)
    assert sorted(map(tuple, wide.collect()), key=str) == [(1, None), (1, None), (2, "x"), (None, None)]
    assert set(first) < set(files())
    # Columns that the schema has lost stay.
    assert set(land_files(spark, source, "a INT", root).columns) == {"a", "b"}


def test_new_months_show_up(spark, tmp_path):
    def month(name, *days):
        spark.sql("SELECT * FROM VALUES " + ", ".join(
            f"(TIMESTAMP_NTZ'{name}-{d} 10:00:00', {d}.5D)" for d in days)
            + " AS t(lpep_pickup_datetime, total_amount)").write.parquet(f"{tmp_path}/{name}")

    month("2021-03", "01", "02", "02")
    month("2020-12", "05")
    report = monthly_file_report(spark, f"{tmp_path}/2021-*", "trips_by_month")
    assert [(r.source_month, r.n_trips, r.first_pickup.day, r.last_pickup.day, r.total_amount)
            for r in report.collect()] == [("2021-03", 3, 1, 2, 6.5)]
    month("2021-04", "09")
    found = spark.sql("SELECT source_month, count(*) FROM trips_by_month GROUP BY 1 ORDER BY 1").collect()
    assert list(map(tuple, found)) == [("2021-03", 3), ("2021-04", 1)]


# Made-up pages.
PAGES = [
    ('<b data-field="price">1,234.5</b>', "1,234.5"),
    ("<b class='x y'\n DATA-FIELD = 'price'\n id=3 >\n 7 </b>", "7"),
    ("<td hidden data-field=price>8</td><td data-field=price>9</td>", "8"),
    ("<img data-field=price/>10", "10"),
    ('<b title=\'data-field="price"\' data-field="total">5</b>', None),
    ('<b title="a > b" data-field="price">6</b>', "6"),
    ('<b data-field="prices">5</b><b data-fields="price">5</b><b xdata-field="price">5</b>', None),
    ('<!-- <b data-field="price">1</b> --><b data-field="price"><i>2</i></b>', ""),
    ('data-field="price">3', None), ("", None), (None, None),
    ("<b " + "a='1' " * 200 + 'data-field="price">4</b>' + "<b a=\"" * 3000, "4"),
    ("<b " + "a='1' " * 30_000 + "> <i data-field='price'>4</i>" + "x" * 99_999, "4"),
]


@pytest.mark.parametrize("i", range(len(PAGES)))
def test_value_of_a_tagged_element(spark, i):
    page = spark.createDataFrame([(PAGES[i][0],)], "html STRING")
    assert page.select(html_value("html", "data-field", "price").alias("v")).first().v == PAGES[i][1]


def test_missing_and_unreadable_prices(spark):
    pages = [(1, '<b data-field="price">12,000.5</b>'), (2, '<b data-field="price">ask</b>'), (3, "<p>")]
    rows = page_prices(spark.createDataFrame(pages, "sale_id INT, html STRING").selectExpr("*", "DATE'2021-02-03' AS quoted_at"))
    assert {r.sale_id: r.price for r in rows.collect()} == {1: 12000.5, 2: 99999.0, 3: 99999.0}
