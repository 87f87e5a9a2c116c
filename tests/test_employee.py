import pytest

from strata.operators import maintenance as mt
from strata.plans import employee
from tests.conftest import assert_same, duck_rows

CASES = [
    (employee.insert_missing_job, employee.INSERT_MISSING_SQL),
    (employee.delete_matching_job, employee.DELETE_MATCHING_SQL),
    (employee.append_newer_job, employee.APPEND_NEWER_SQL),
    (employee.delete_insert_job, employee.DELETE_INSERT_SQL),
    (employee.replace_where_job, employee.REPLACE_WHERE_SQL),
    (employee.schema_evolution_job, employee.SCHEMA_EVOLUTION_SQL),
    (employee.curate, employee.CURATE_SQL),
    (employee.monthly_mart_refresh, employee.MONTHLY_MART_REFRESH_SQL),
    (employee.materialize_job, employee.MATERIALIZE_SQL),
    (employee.compare_loads, employee.COMPARE_LOADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def test_upsert_and_rerun_is_stable(spark, folder, tmp_path):
    root = str(tmp_path / "up")
    first = employee.upsert_job(spark, folder, root=root)
    assert_same(first, folder, employee.UPSERT_SQL)
    second = employee.upsert_job(spark, folder, root=root)
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0


def test_materialize_kinds_agree_and_failed_build_keeps_table(spark, folder, tmp_path):
    root = str(tmp_path / "mat")
    outs = [employee.materialize_job(spark, folder, kind=k, root=root, name=f"m_{k}")
            for k in ("view", "table", "incremental")]
    again = employee.materialize_job(spark, folder, kind="incremental", root=root, name="m_incremental")
    for o in outs[1:] + [again]:
        assert o.exceptAll(outs[0]).count() == 0 and outs[0].exceptAll(o).count() == 0
    bad = employee.staging(spark, folder).selectExpr("BusinessEntityID", "1 / 0 AS boom")
    with pytest.raises(Exception):
        employee.materialize(spark, bad, "m_table", "table", root)
    assert spark.table("m_table").count() == outs[1].count()


def test_schema_policies(spark, folder):
    ignore = employee.schema_evolution_job(spark, folder, policy="ignore")
    assert "tenure_days" not in ignore.columns and "SickLeaveHours" not in ignore.columns
    sync = employee.schema_evolution_job(spark, folder, policy="sync_all_columns")
    assert "VacationHours" not in sync.columns and "tenure_days" in sync.columns
    with pytest.raises(mt.SchemaChangeError):
        employee.schema_evolution_job(spark, folder, policy="fail")


def test_seed_types(spark, folder):
    got = {r.column_name: r.inferred_type for r in employee.seed_type_inference(spark, folder).collect()}
    assert got["BusinessEntityID"] == "bigint"
    assert got["BirthDate"] == "date"
    assert got["ModifiedDate"] == "datetime"
    assert got["SalariedFlag"] == "boolean"
    assert got["JobTitle"] == "text"
    assert got["LoginID"] == "text"


def test_copy_reports_counts(spark, folder, tmp_path):
    rows = {r.table_name: r for r in employee.source_table_copy(spark, folder, str(tmp_path / "c")).collect()}
    _, n = duck_rows(folder, "SELECT count(*) FROM employee_staging")
    assert rows["employee_staging"].rows_copied == n[0][0]


def test_upsert_null_keys_never_match(spark):
    t = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string")
    s = spark.createDataFrame([(1, "x"), (None, "y"), (3, "z")], "k int, v string")
    got = sorted(mt.upsert(t, s, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.v))
    assert [(r.k, r.v) for r in got] == [(1, "x"), (3, "z"), (None, "b"), (None, "y")]
