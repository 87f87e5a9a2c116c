import pytest

from strata.operators.marts import metric
from strata.operators.stats import flag_rate
from strata.plans import dealer, lineage, orders, payments
from strata.sources.tables import read_table
from tests.conftest import assert_same


def test_rfm_mart(spark, folder):
    assert_same(orders.customer_rfm_mart(spark, folder), folder, orders.CUSTOMER_RFM_MART_SQL)


@pytest.mark.parametrize("job,sql", [(orders.shipping_spans, orders.SHIPPING_SPANS_SQL),
                                     (orders.order_value_metrics, orders.ORDER_VALUE_METRICS_SQL),
                                     (dealer.daily_sales, dealer.DAILY_SALES_SQL)])
def test_spans_and_metrics(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def test_undocumented_models_are_those_the_coverage_lacks(spark, folder):
    missing = {r.model_type: r["count"] for r in
               lineage.undocumented_models(spark, folder).groupBy("model_type").count().collect()}
    for r in lineage.documentation_coverage(spark, folder).filter("layer <> 'all'").collect():
        assert missing.get(r.layer, 0) == r.n_models - r.n_described


def test_sales_mart_and_fanout(spark, folder):
    assert_same(orders.order_sales_mart(spark, folder), folder, orders.ORDER_SALES_MART_SQL)
    lines = read_table(spark, folder, "lineitem")
    check = orders.join_fanout(lines, orders.sales_lines(spark, folder)).first()
    assert check.rows_before == check.rows_after


def test_metric_matches_dealer_trailing(spark, folder):
    df = dealer.sales(spark, folder)
    got = metric(df, "purchase_date", "month", "total", "sum", ["motorcycle_group"], 3, name="revenue")
    want = dealer.trailing_revenue_metric(spark, folder).withColumnRenamed("month", "period")
    cols = ["motorcycle_group", "period", "revenue", "trailing"]
    key = lambda r: tuple(str(x) for x in r)
    a = sorted((tuple(r[c] for c in cols) for r in got.collect()), key=key)
    b = sorted((tuple(r[c] for c in cols) for r in want.collect()), key=key)
    assert len(a) == len(b) and all(x[:2] == y[:2] and x[2] == pytest.approx(y[2]) for x, y in zip(a, b))


def test_flag_rate_matches_type_rates(spark, folder):
    got = {r.type: r for r in flag_rate(payments.payments(spark, folder), "type", "isFraud", "amount").collect()}
    want = {r.type: r for r in payments.fraud_rate_by_type(spark, folder).collect()}
    for t, r in want.items():
        assert got[t].n_flagged == r.n_fraud
        assert got[t].flag_rate_pct == pytest.approx(r.fraud_rate_pct)
        assert got[t].flagged_amount_pct == pytest.approx(r.fraud_amount_pct)
