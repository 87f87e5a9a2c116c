import pytest

from strata.plans import dealer
from tests.conftest import assert_same, duck_rows

CASES = [
    (dealer.sales_clean, dealer.SALES_CLEAN_SQL),
    (dealer.price_deviation, dealer.PRICE_DEVIATION_SQL),
    (dealer.total_iqr_outliers, dealer.TOTAL_IQR_OUTLIERS_SQL),
    (dealer.anomaly_share, dealer.ANOMALY_SHARE_SQL),
    (dealer.trimmed_summary, dealer.TRIMMED_SUMMARY_SQL),
    (dealer.sales_resample, dealer.SALES_RESAMPLE_SQL),
    (dealer.star_schema, dealer.STAR_SCHEMA_SQL),
    (dealer.model_list, dealer.MODEL_LIST_SQL),
    (dealer.monthly_group_pivot, dealer.MONTHLY_GROUP_PIVOT_SQL),
    (dealer.trailing_revenue_metric, dealer.TRAILING_REVENUE_METRIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def test_repeat_purchases_lists_are_ordered(spark, folder):
    rows = dealer.repeat_purchases(spark, folder).collect()
    clean = {(r.dealer, r.motorcycle_name): r for r in dealer.sales(spark, folder).groupBy(
        "dealer", "motorcycle_name").count().collect()}
    assert all(r.n_sales > 1 and len(r.sales) == r.n_sales for r in rows)
    assert {(r.dealer, r.motorcycle_name) for r in rows} == {k for k, v in clean.items() if v["count"] > 1}
    for r in rows:
        keys = [(s.purchase_date, s.total) for s in r.sales]
        assert keys == sorted(keys)


def test_model_list_limit(spark, folder):
    full = {r.dealer: r for r in dealer.model_list(spark, folder).collect()}
    short = {r.dealer: r for r in dealer.model_list(spark, folder, limit=2).collect()}
    for d, r in full.items():
        assert short[d].models == ", ".join(r.models.split(", ")[:2])
        assert short[d].n_models == r.n_models


def test_holidays_tag_sales(spark, folder):
    out = dealer.sales_with_holidays(spark, folder)
    _, days = duck_rows(folder, "SELECT holiday_date, kind, holiday_name FROM holidays")
    seen = set()
    for r in out.collect():
        today = [(kind, name) for day, kind, name in days if day == r.purchase_date]
        kinds = {kind for kind, _ in today}
        assert (r.is_public_holiday, r.is_shared_leave) == ("public" in kinds, "shared leave" in kinds)
        assert r.holiday_name == (" / ".join(sorted({name for _, name in today})) or None)
        seen |= kinds
    assert seen == {"public", "shared leave"}
    _, n = duck_rows(folder, "SELECT count(*) FROM (SELECT DISTINCT * FROM dealer_sales)")
    assert out.count() == n[0][0]
