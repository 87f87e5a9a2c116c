import json

import pytest
from pyspark.sql import functions as F

from strata.plans import customers
from tests.conftest import assert_same

CASES = [
    (customers.cdc_unwrap, customers.CDC_UNWRAP_SQL),
    (customers.changelog_table, customers.CHANGELOG_TABLE_SQL),
    (customers.customer_snapshot_timestamp, customers.SNAPSHOT_TIMESTAMP_SQL),
    (customers.customer_snapshot_check, customers.SNAPSHOT_CHECK_SQL),
    (customers.customer_snapshot_hard_deletes, customers.SNAPSHOT_HARD_DELETES_SQL),
    (customers.customer_changes_since, customers.CHANGES_SINCE_SQL),
    (customers.customer_latest_changes, customers.LATEST_CHANGES_SQL),
    (customers.customer_change_archive, customers.CHANGE_ARCHIVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("tasks", [1, 3, 9])
def test_scan_crosses_tasks(spark, tasks):
    from strata.operators.scan import scan
    rows = [(k, i, float((i * 7) % 11)) for k in (None, 1, 2) for i in range(23)] + [(5, 0, 0.0)]
    df = spark.createDataFrame(rows, "k int, o int, v double").withColumn("odd", F.col("v") % 2 == 1)
    small = {(r.k, r.o): r for r in scan(df, ["k"], ["o"], prev=["v"], next_=["v"], running_max=["v"],
                                          running_count=["odd"], num_partitions=tasks).collect()}
    assert len(small) == len(rows)
    for k in (None, 1, 2):
        vals = [float((i * 7) % 11) for i in range(23)]
        for i in range(23):
            r = small[(k, i)]
            assert r.prev_v == (vals[i - 1] if i else None)
            assert r.next_v == (vals[i + 1] if i < 22 else None)
            assert r.max_before_v == (max(vals[:i]) if i else None)
            assert r.count_before_odd == sum(v % 2 for v in vals[:i])
            assert r._pos == i


def test_snapshot_has_one_open_version_per_key(spark, folder):
    for job in (customers.customer_snapshot_timestamp, customers.customer_snapshot_check):
        out = job(spark, folder)
        assert out.filter("valid_to IS NULL").groupBy("id").count().filter("count > 1").count() == 0


def test_cursor_is_persisted(spark, folder, tmp_path):
    path = str(tmp_path / "cursor")
    out = customers.customer_changes_since(spark, folder, since_lsn=0, cursor_path=path)
    top = out.agg({"lsn": "max"}).first()[0]
    assert customers.load_cursor(spark, path, -1) == top
    assert customers.customer_changes_since(spark, folder, since_lsn=0, cursor_path=path).count() == 0


def test_archived_rows_hold_the_whole_envelope(spark, folder, tmp_path):
    customers.customer_change_archive(spark, folder, target=str(tmp_path / "archive"))
    lines = spark.read.text(str(tmp_path / "archive"), recursiveFileLookup=True)
    fields = {tuple(json.loads(r.value)) for r in lines.collect()}
    assert fields == {("lsn", "topic", "topic_partition", "op", "ts_ms", "before", "after")}
