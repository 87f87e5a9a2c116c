"""Multi-run snapshot counts on small made-up seeds (ten people, then changes)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.scd import snapshot_merge

SCHEMA = "id int, name string, some_date timestamp_ntz"


def _seed(spark, ids, names=None, day=1):
    names = names or {}
    rows = [(i, names.get(i, f"name{i}"), dt.datetime(2020, 1, day, 0, 0, i % 60)) for i in ids]
    return spark.createDataFrame(rows, SCHEMA)


def _runs(spark, strategy, check_cols=None):
    first = _seed(spark, range(1, 11))
    second = first.unionByName(_seed(spark, range(11, 21)))
    third = _seed(spark, range(1, 11), day=2).unionByName(_seed(spark, range(11, 21)))
    fourth = _seed(spark, range(1, 11), {i: f"new{i}" for i in range(1, 11)}, day=2) \
        .unionByName(_seed(spark, range(11, 21)))
    counts, hist = [], None
    for i, src in enumerate([first, second, third, fourth]):
        hist = snapshot_merge(hist, src, ["id"], strategy, updated_at="some_date" if strategy == "timestamp" else None,
                              check_cols=check_cols, as_of=f"2021-01-0{i + 1} 00:00:00").cache()
        counts.append(hist.count())
    return counts, hist


def test_timestamp_strategy_counts(spark):
    counts, hist = _runs(spark, "timestamp")
    assert counts == [10, 20, 30, 30]
    assert hist.filter("valid_to IS NULL").groupBy("id").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("cols,want", [(None, [10, 20, 30, 40]), (["name"], [10, 20, 20, 30]),
                                       (["some_date"], [10, 20, 30, 30])])
def test_check_strategy_counts(spark, cols, want):
    counts, _ = _runs(spark, "check", cols)
    assert counts == want


def test_rerun_changes_nothing_and_hard_deletes_reopen(spark):
    src = _seed(spark, range(1, 6))
    h1 = snapshot_merge(None, src, ["id"], "timestamp", "some_date", as_of="2021-01-01 00:00:00").cache()
    h2 = snapshot_merge(h1, src, ["id"], "timestamp", "some_date", as_of="2021-01-02 00:00:00").cache()
    assert h2.exceptAll(h1).count() == 0 and h1.exceptAll(h2).count() == 0
    h3 = snapshot_merge(h2, _seed(spark, range(1, 5)), ["id"], "timestamp", "some_date",
                        invalidate_hard_deletes=True, as_of="2021-01-03 00:00:00").cache()
    assert h3.filter("id = 5 AND valid_to IS NULL").count() == 0
    h4 = snapshot_merge(h3, _seed(spark, range(1, 6), day=3), ["id"], "timestamp", "some_date",
                        invalidate_hard_deletes=True, as_of="2021-01-04 00:00:00").cache()
    assert h4.filter("id = 5 AND valid_to IS NULL").count() == 1
    assert h4.filter("valid_to IS NULL").count() == 5


def test_new_source_column_is_added(spark):
    src = _seed(spark, range(1, 4))
    h1 = snapshot_merge(None, src, ["id"], "timestamp", "some_date", as_of="2021-01-01 00:00:00")
    wider = _seed(spark, range(1, 4), day=2).withColumn("last_initial", F.substring("name", 1, 1))
    h2 = snapshot_merge(h1, wider, ["id"], "timestamp", "some_date", as_of="2021-01-02 00:00:00")
    assert "last_initial" in h2.columns and h2.count() == 6
