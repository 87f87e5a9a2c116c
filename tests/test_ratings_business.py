import json
import math
import random

import pytest

from strata.plans import business, ratings
from strata.streaming import jobs
from tests.conftest import assert_same, duck_rows

CASES = [
    (ratings.channel_shares, ratings.CHANNEL_SHARES_SQL),
    (ratings.top_raters, ratings.TOP_RATERS_SQL),
    (ratings.ratings_windowed_counts, ratings.WINDOWED_COUNTS_SQL),
    (ratings.source_freshness, ratings.FRESHNESS_SQL),
    (ratings.ratings_at_time_status, ratings.RATINGS_AT_TIME_STATUS_SQL),
    (ratings.customer_activity_log, ratings.CUSTOMER_ACTIVITY_LOG_SQL),
    (business.txn_decode, business.TXN_DECODE_SQL),
    (business.txn_rfm, business.TXN_RFM_SQL),
    (business.contact_directory, business.CONTACT_DIRECTORY_SQL),
    (business.txn_surrogate_keys, business.TXN_SURROGATE_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def test_data_tests(spark, folder):
    got = {r.test_name: r for r in business.txn_data_tests(spark, folder).collect()}
    _, rows = duck_rows(folder, business.TXN_DATA_TESTS_SQL)
    for name, n in rows:
        assert got[name].failures == n
        assert got[name].status == ("fail" if n else "pass")


def test_median_stars_brute_force(spark, folder):
    import statistics
    got = {(r.bucket_start, r.club_status): r for r in ratings.windowed_median_stars(spark, folder).collect()}
    cur = {r.id: r.club_status for r in __import__("strata.plans.customers", fromlist=["x"]).changelog_table(
        spark, folder).collect()}
    _, rows = duck_rows(folder, "SELECT DISTINCT rating_id, user_id, stars, time_bucket(INTERVAL 60 MINUTE, "
                                "rating_time) FROM ratings WHERE stars IS NOT NULL")
    groups = {}
    for _, user, stars, bucket in rows:
        groups.setdefault((bucket, cur.get(user)), []).append(stars)
    assert len(got) == len(groups)
    for k, v in groups.items():
        assert got[k].n_ratings == len(v)
        assert got[k].median_stars == pytest.approx(statistics.median(v))


def test_density_matches_formula(spark, folder):
    import numpy as np
    got = sorted((r.x, r.density) for r in ratings.stars_density(spark, folder).collect())
    _, rows = duck_rows(folder, "SELECT stars FROM (SELECT DISTINCT * FROM ratings) WHERE stars IS NOT NULL")
    v = np.array([r[0] for r in rows], dtype=float)
    h = v.std(ddof=1) * len(v) ** -0.2
    xs = np.linspace(v.min(), v.max(), 100)
    assert len(got) == 100
    for (x, d), gx in zip(got, xs):
        assert x == pytest.approx(gx)
        assert d == pytest.approx(np.mean(np.exp(-((gx - v) / h) ** 2 / 2)) / (h * math.sqrt(2 * math.pi)))


def test_txn_json_orders_children(spark, folder):
    rows = business.business_with_txn_json(spark, folder).collect()
    _, n = duck_rows(folder, "SELECT count(*) FROM businesses")
    assert len(rows) == n[0][0]
    for r in rows:
        if r.n_txns == 0:
            assert r.txns_json is None
        else:
            kids = json.loads(r.txns_json)
            assert len(kids) == r.n_txns
            keys = [(k.get("card_number"), k.get("timestamp") or "", float(k["amount"]) if k.get("amount") is not None
                     else -1e18) for k in kids]
            assert [k[0] for k in keys] == sorted(k[0] for k in keys)


def test_streams_match_batch(spark, folder, tmp_path):
    from strata.plans import customers
    sink = jobs.cdc_stream_sink(spark, folder, root=str(tmp_path / "cdc"))
    again = jobs.cdc_stream_sink(spark, folder, root=str(tmp_path / "cdc"))
    want = customers.cdc_unwrap(spark, folder)
    cols = want.columns
    for got in (sink, again):
        assert got.select(*cols).exceptAll(want).count() == 0 and want.exceptAll(got.select(*cols)).count() == 0
    enriched = jobs.enriched_ratings(spark, folder, root=str(tmp_path / "enr"))
    cur = customers.changelog_table(spark, folder).selectExpr("id AS user_id", "first_name", "last_name",
                                                              "club_status")
    batch = ratings.raw_ratings(spark, folder).join(cur, "user_id").select(*enriched.columns)
    assert enriched.exceptAll(batch).count() == 0 and batch.exceptAll(enriched).count() == 0
    landed = jobs.ratings_to_table(spark, folder, root=str(tmp_path / "land"))
    assert landed.count() == ratings.raw_ratings(spark, folder).count()
    alerts = jobs.low_rating_alerts(spark, folder, root=str(tmp_path / "alerts"))
    assert alerts.groupBy("rating_id").count().filter("count > 1").count() == 0
    txn = jobs.txn_enrichment(spark, folder, root=str(tmp_path / "txn"))
    _, n = duck_rows(folder, "SELECT count(*) FROM business_txns t JOIN businesses b USING (business_id)")
    assert txn.count() == n[0][0]


def test_events_as_of_a_time(spark):
    from strata.operators.asof import as_of
    rng = random.Random(6)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(30)])) for i in range(300)]
    events = [(rng.choice([1, 1, 2, 9]), rng.choice([None, *range(30)]), n, f"e{n}") for n in range(80)]
    found = as_of(spark.createDataFrame(rows, "id INT, user INT, at INT"), "user", "at",
                  spark.createDataFrame(events, "user INT, at INT, n INT, what STRING"), "user", "at", "n", ["what"])
    last = lambda es: max(es, key=lambda e: e[2], default=(None,) * 4)[3]
    want = {(i, last([e for e in events if e[0] == user and None not in (e[1], at) and e[1] <= at]),
             last([e for e in events if e[0] == user])) for i, user, at in rows}
    assert {(r.id, r.then and r.then.what, r.now and r.now.what) for r in found.collect()} == want
