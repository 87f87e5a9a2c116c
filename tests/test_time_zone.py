"""Results must not depend on the session time zone."""

import pytest

from strata.plans import business, customers, ratings
from tests.conftest import assert_same

CASES = [
    (customers.cdc_unwrap, customers.CDC_UNWRAP_SQL),
    (customers.customer_snapshot_hard_deletes, customers.SNAPSHOT_HARD_DELETES_SQL),
    (business.txn_decode, business.TXN_DECODE_SQL),
    (ratings.source_freshness, ratings.FRESHNESS_SQL),
    (ratings.ratings_windowed_counts, ratings.WINDOWED_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_new_york(spark, folder, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, folder), folder, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stream_buckets_in_new_york(spark, folder, tmp_path):
    from strata.streaming import jobs
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        live = jobs.windowed_counts_stream(spark, folder, root=str(tmp_path / "w"))
        assert_same(live, folder, ratings.WINDOWED_COUNTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
