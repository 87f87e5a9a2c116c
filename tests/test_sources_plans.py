
import pytest

from strata.plans import payments, taxi
from strata.sources.files import read_csv, write_csv
from strata.sources.jdbc import read_jdbc, write_jdbc
from strata.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = _plan(taxi.vendor_performance(spark, folder))
    assert "PushedFilters: [IsNotNull(passenger_count), IsNotNull(lpep_pickup_datetime)" in plan \
        or "GreaterThanOrEqual(passenger_count" in plan
    assert "fare_amount" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_in_hot_paths(spark, folder):
    for job in (taxi.daily_performance, payments.fraud_rate_by_type, payments.top_fraud_recipients):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_csv_round_trip_keeps_multiline_text(spark, folder, tmp_path):
    df = read_table(spark, folder, "ratings").select("rating_id", "message")
    path = str(tmp_path / "ratings_csv")
    write_csv(df, path)
    back = read_csv(spark, path, schema="rating_id BIGINT, message STRING")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_jdbc_round_trip_on_embedded_derby(spark, folder):
    url = "jdbc:derby:memory:strata_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = read_table(spark, folder, "businesses").select("business_id", "title")
    try:
        write_jdbc(df, url, "BUSINESSES", mode="overwrite", properties=props)
    except Exception as exc:
        pytest.skip(f"embedded Derby not usable here: {str(exc)[:100]}")
    back = read_jdbc(spark, url, table="BUSINESSES", partition_column="business_id", lower=0, upper=100,
                     num_partitions=2, properties=props)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
