"""Cases in which a job runs again, or its input is extreme."""

import datetime as dt
import json

import numpy as np
import pytest
from strata.operators.marts import metric
from strata.operators.stats import prune_by_vif
from strata.plans import lineage, posts
from strata.plans.business import children_as_json
from strata.plans.employee import refresh_monthly_mart
from strata.sources.formats import load_seed


def test_moved_employee_leaves_the_old_month(spark, tmp_path):
    rows = lambda *months: spark.createDataFrame(
        [(i, dt.datetime(2024, m, 5)) for i, m in enumerate(months)], "id int, modifieddate timestamp_ntz")
    mart = str(tmp_path / "mart")
    for months in ((1, 3, 4), (1, 4, 4)):
        refresh_monthly_mart(rows(*months), mart, "2024-04-10")
    found = sorted((r.id, r.load_month) for r in spark.read.parquet(mart).collect())
    assert found == [(1, 202404), (2, 202404)]


def test_collinear_column_is_dropped(spark):
    rng = np.random.default_rng(1)
    rows = [(float(a), 2e6 * float(a), float(c)) for a, c in rng.normal(size=(50, 2))]
    found = {r.column_name: r for r in prune_by_vif(spark.createDataFrame(rows, "a double, b double, c double"),
                                                    ["a", "b", "c"]).collect()}
    assert [found[c].dropped_round for c in "abc"].count(1) == 1 and found["c"].dropped_round is None
    assert found["a"].final_vif == float("inf") or found["b"].final_vif == float("inf")


def test_metric_keeps_values_of_a_null_dimension(spark):
    df = spark.createDataFrame([(None, dt.datetime(2024, 1, 2), 3.0), ("x", dt.datetime(2024, 1, 2), 4.0)],
                               "g string, t timestamp_ntz, v double")
    assert {r.g: float(r.value) for r in metric(df, "t", "month", "v", dims=["g"]).collect()} == {None: 3.0, "x": 4.0}


def test_json_children_keep_null_fields(spark):
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    child = spark.createDataFrame([(1, None, "b")], "k int, a string, b string")
    found = {r.k: r.c_json for r in children_as_json(parent, child, "k", ["a", "b"], ["b"], "c").collect()}
    assert json.loads(found[1]) == [{"a": None, "b": "b"}] and found[2] is None


def test_seed_with_quotes_and_lines(spark, tmp_path):
    (tmp_path / "seed.csv").write_text('id,note\n1,"two\nlines"\n2,"a ""quoted"" word"\n')
    assert {r.id: r.note for r in load_seed(spark, str(tmp_path / "seed.csv")).collect()} == {
        1: "two\nlines", 2: 'a "quoted" word'}


def test_encryption_key_is_not_in_the_plan(spark, folder, capsys):
    key = bytes(range(16, 48))
    posts.content_encryption(spark, folder, key).explain("extended")
    assert key.hex() not in capsys.readouterr().out.lower()


def test_primary_key_test_counts_beside_others(spark, monkeypatch):
    test = lambda i, kind: (f"t{i}", "test", kind, "id", ["m"], None)
    nodes = spark.createDataFrame([("m", "model", None, None, [], "marts"), test(1, "unique"), test(2, "not_null"),
                                   test(3, "accepted_values")],
                                  "resource_id string, resource_type string, test_type string, column_name string, "
                                  "depends_on array<string>, layer string")
    monkeypatch.setattr(lineage, "raw_nodes", lambda *_: nodes)
    monkeypatch.setattr(lineage, "enabled_nodes", lambda n: n)
    assert lineage.missing_primary_key_tests(spark, "").count() == 0


@pytest.mark.parametrize("job", [lineage.documentation_coverage, lineage.test_coverage])
def test_coverage_of_no_models(spark, monkeypatch, job):
    nodes = spark.createDataFrame([], "resource_id string, resource_type string, is_described boolean, layer string, "
                                      "test_type string, column_name string, depends_on array<string>")
    monkeypatch.setattr(lineage, "raw_nodes", lambda *_: nodes)
    monkeypatch.setattr(lineage, "enabled_nodes", lambda n: n)
    assert [(r.layer, r.n_models) for r in job(spark, "").collect()] == [("all", 0)]
