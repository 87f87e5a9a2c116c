import numpy as np
import pytest

from strata.plans import payments
from tests.conftest import assert_same, duck_rows

CASES = [
    (payments.fraud_rate_by_type, payments.FRAUD_RATE_BY_TYPE_SQL),
    (payments.fraud_rate_by_hour, payments.FRAUD_RATE_BY_HOUR_SQL),
    (payments.amount_quartile_bins, payments.AMOUNT_QUARTILE_BINS_SQL),
    (payments.amount_iqr_outliers, payments.AMOUNT_IQR_OUTLIERS_SQL),
    (payments.amount_zscore_outliers, payments.AMOUNT_ZSCORE_OUTLIERS_SQL),
    (payments.top_fraud_recipients, payments.TOP_FRAUD_RECIPIENTS_SQL),
    (payments.pass_through_accounts, payments.PASS_THROUGH_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def test_ingest_matches_sql_and_jitter_bounds(spark, folder):
    out = payments.ingest(spark, folder)
    cols = [c for c in out.columns if c != "event_ts"]
    assert_same(out, folder, payments.INGEST_SQL, cols=cols)
    bad = out.filter("event_ts < timestampadd(HOUR, hour_of_day, CAST(event_date AS TIMESTAMP_NTZ)) "
                     "OR event_ts > timestampadd(SECOND, hour_of_day * 3600 + 360, "
                     "CAST(event_date AS TIMESTAMP_NTZ))").count()
    assert bad == 0


def test_nested_by_step_totals(spark, folder):
    rows = payments.nested_by_step(spark, folder).collect()
    _, want = duck_rows(folder, "SELECT step, count(*) FROM payments GROUP BY step")
    assert {r.step: r.n_txns for r in rows} == dict(want)
    for r in rows:
        types = [t.type for t in r.by_type]
        assert types == sorted(types)
        assert sum(t.n_txns for t in r.by_type) == r.n_txns
        for t in r.by_type:
            keys = [(x.nameOrig, x.nameDest, x.amount) for x in t.txns]
            assert keys == sorted(keys) and len(keys) == t.n_txns


def _clean_matrix(folder):
    cols = payments.BALANCE_COLUMNS
    _, rows = duck_rows(folder, f"SELECT {', '.join(cols)} FROM payments WHERE "
                        + " AND ".join(f"{c} IS NOT NULL" for c in cols))
    return np.array(rows, dtype=float)


def test_correlated_columns_brute_force(spark, folder):
    x = _clean_matrix(folder)
    r = np.corrcoef(x, rowvar=False)
    got = {row.column_name: row for row in payments.correlated_columns(spark, folder).collect()}
    for i, c in enumerate(payments.BALANCE_COLUMNS):
        assert got[c].position == i + 1
        if i == 0:
            assert got[c].max_abs_r_earlier is None and not got[c].flagged
        else:
            best = max(abs(r[j, i]) for j in range(i))
            assert got[c].max_abs_r_earlier == pytest.approx(best, abs=1e-9)
            assert got[c].flagged == (best > 0.7)


def test_vif_pruning_brute_force(spark, folder):
    x = _clean_matrix(folder)
    names = list(payments.BALANCE_COLUMNS)
    remaining = list(range(len(names)))
    dropped, final = {}, {}
    rnd = 0
    while remaining:
        rnd += 1
        vifs = []
        for i in remaining:
            others = [j for j in remaining if j != i]
            y = x[:, i]
            if others:
                beta, *_ = np.linalg.lstsq(x[:, others], y, rcond=None)
                r2 = 1 - ((y - x[:, others] @ beta) ** 2).sum() / (y ** 2).sum()
                vifs.append(1 / (1 - r2))
            else:
                vifs.append(1.0)
        for i, v in zip(remaining, vifs):
            final[i] = v
        w = int(np.argmax(vifs))
        if vifs[w] > 10:
            dropped[remaining[w]] = rnd
            remaining.pop(w)
        else:
            break
    got = {r.column_name: r for r in payments.vif_pruning(spark, folder).collect()}
    for i, c in enumerate(names):
        assert got[c].dropped_round == dropped.get(i)
        assert got[c].final_vif == pytest.approx(final[i], rel=1e-4)


def test_quantile_paths_agree(spark, folder):
    from strata.operators.ranking import exact_quantiles
    df = payments.payments(spark, folder)
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75}
    mem = {r.type: r for r in exact_quantiles(df, ["type"], "amount", probs).collect()}
    srt = {r.type: r for r in exact_quantiles(df, ["type"], "amount", probs, num_partitions=5).collect()}
    assert mem.keys() == srt.keys()
    for t in mem:
        assert mem[t].n == srt[t].n
        for k in probs:
            assert mem[t][k] == pytest.approx(srt[t][k], rel=1e-12)
    overall = exact_quantiles(df, [], "amount", probs, num_partitions=5).first()
    assert overall.n == df.filter("amount IS NOT NULL").count()


def test_groups_without_values_have_no_outliers(spark):
    from strata.operators.stats import iqr_outliers, zscore_outliers
    rows = [("a", float(v)) for v in [*range(9), *range(9), 900]] + [("b", None), ("b", None), (None, 3.0), (None, None)]
    df = spark.createDataFrame(rows, "kind STRING, v DOUBLE")
    fences = {r.kind: (r.q1, r.upper_fence, r.n_outliers, r.n_rows) for r in iqr_outliers(df, ["kind"], "v").collect()}
    assert fences == {"a": (2.0, 13.25, 1, 19), "b": (None, None, 0, 2), None: (3.0, 3.0, 0, 2)}
    scores = {r.kind: (r.n_txns, r.mean_amount, r.n_outliers) for r in zscore_outliers(df, ["kind"], "v").collect()}
    assert scores == {"a": (19, pytest.approx(972 / 19), 1), "b": (2, None, 0), None: (2, 3.0, 0)}
