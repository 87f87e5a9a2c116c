import math

import pytest

from strata.plans import taxi
from tests.conftest import assert_same, duck_rows

CASES = [
    (taxi.vendor_performance, taxi.VENDOR_PERFORMANCE_SQL),
    (taxi.payment_type_performance, taxi.PAYMENT_TYPE_PERFORMANCE_SQL),
    (taxi.daily_performance, taxi.DAILY_PERFORMANCE_SQL),
    (taxi.monthly_performance, taxi.MONTHLY_PERFORMANCE_SQL),
    (taxi.daily_longest_trip, taxi.DAILY_LONGEST_TRIP_SQL),
    (taxi.zone_cube, taxi.ZONE_CUBE_SQL),
    (taxi.top_routes, taxi.TOP_ROUTES_SQL),
    (taxi.taxi_load_activity, taxi.LOAD_ACTIVITY_SQL),
    (taxi.distance_histogram, taxi.DISTANCE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def test_correlation_matches_duckdb(spark, folder):
    got = {(r.col_a, r.col_b): r.r for r in taxi.correlation_matrix(spark, folder).collect()}
    assert len(got) == 25
    cols = taxi.MEASURE_COLUMNS
    where = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    for a in cols:
        for b in cols:
            _, rows = duck_rows(folder, f"SELECT corr({a}, {b}) FROM taxi_trips WHERE {where}")
            want = rows[0][0]
            if want is None or (isinstance(want, float) and math.isnan(want)):
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(want, abs=1e-9)


def test_regression_matches_normal_equations(spark, folder):
    import numpy as np
    out = {r.term: r for r in taxi.fare_regression(spark, folder).collect()}
    _, rows = duck_rows(folder, "SELECT trip_distance, passenger_count, total_amount FROM taxi_trips "
                                "WHERE trip_distance IS NOT NULL AND passenger_count IS NOT NULL "
                                "AND total_amount IS NOT NULL")
    x = np.array([[1.0, r[0], r[1]] for r in rows])
    y = np.array([r[2] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    err = y - x @ beta
    for term, b in zip(["intercept", "trip_distance", "passenger_count"], beta):
        assert out[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert out[term].mae == pytest.approx(np.abs(err).mean(), rel=1e-6)
        assert out[term].mse == pytest.approx((err ** 2).mean(), rel=1e-6)


def test_imputation_keeps_present_values(spark, folder):
    rows = taxi.passenger_imputation(spark, folder).select(
        "passenger_count", "passenger_count_imputed").collect()
    present = sorted(r.passenger_count for r in rows if r.passenger_count is not None)
    filled = {r.passenger_count_imputed for r in rows if r.passenger_count is None}
    assert all(r.passenger_count == r.passenger_count_imputed for r in rows if r.passenger_count is not None)
    assert len(filled) <= 1
    if filled:
        m = filled.pop()
        mid = (len(present) - 1) / 2
        near = present[max(0, int(mid - 0.01 * len(rows)) - 1): int(mid + 0.01 * len(rows)) + 2]
        assert m in near
