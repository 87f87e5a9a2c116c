import os

import pytest

from strata.plans import lineage

SCHEMA = ("resource_id string, resource_name string, resource_type string, file_path string, "
          "materialized string, source_name string, column_name string, test_type string, "
          "package_name string, is_enabled boolean, is_described boolean, depends_on array<string>")


def _node(rid, rtype, path, mat=None, deps=(), src=None, described=False, enabled=True, col=None, ttype=None):
    return (rid, rid.split(".")[-1], rtype, path, mat, src, col, ttype, "p", enabled, described, list(deps))


@pytest.fixture(scope="module")
def graph_folder(spark, tmp_path_factory):
    # A small made-up project graph with one planted case per rule.
    rows = [
        _node("source.p.s1.t1", "source", "models/staging/s1/_sources.yml", src="s1"),
        _node("source.p.s1.t2", "source", "models/staging/s1/_sources.yml", src="s1"),
        _node("source.p.s2.t3", "source", "models/staging/s2/_sources.yml", src="s2"),
        _node("model.p.stg_a", "model", "models/staging/s1/stg_a.sql", "view", ["source.p.s1.t1"], described=True),
        _node("model.p.stg_b", "model", "models/staging/s1/stg_b.sql", "view",
              ["source.p.s1.t1", "source.p.s1.t2"]),
        _node("model.p.int_c", "model", "models/intermediate/int_c.sql", "ephemeral", ["model.p.stg_a"]),
        _node("model.p.fct_d", "model", "models/marts/fct_d.sql", "table", ["model.p.stg_a", "model.p.int_c"]),
        _node("model.p.fct_e", "model", "models/marts/fct_e.sql", "table", ["model.p.stg_b"]),
        _node("model.p.fct_f", "model", "models/marts/fct_f.sql", "table", ["model.p.stg_b"]),
        _node("model.p.fct_g", "model", "models/marts/fct_g.sql", "table", ["model.p.stg_b"]),
        _node("model.p.root_h", "model", "models/marts/root_h.sql", "table", []),
        _node("model.p.off", "model", "models/marts/off.sql", "table", ["model.p.stg_b"], enabled=False),
        _node("test.p.unique_fct_d_id", "test", "models/marts/_schema.yml", deps=["model.p.fct_d"],
              col="id", ttype="unique"),
        _node("test.p.not_null_fct_d_id", "test", "models/marts/_schema.yml", deps=["model.p.fct_d"],
              col="id", ttype="not_null"),
    ]
    folder = str(tmp_path_factory.mktemp("graph"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "lineage_nodes.parquet"))
    return folder


def _rules(df):
    return {(r.rule, r.resource_id, r.related) for r in df.collect()}


def test_fanout(spark, graph_folder):
    rows = lineage.model_fanout(spark, graph_folder).collect()
    assert [(r.parent, r.n_leaf_children, r.leaf_children) for r in rows] == [
        ("model.p.stg_b", 3, "model.p.fct_e, model.p.fct_f, model.p.fct_g")]


def test_source_rules(spark, graph_folder):
    got = _rules(lineage.source_rules(spark, graph_folder))
    assert ("source_fanout", "source.p.s1.t1", "model.p.stg_a") in got
    assert ("source_fanout", "source.p.s1.t1", "model.p.stg_b") in got
    assert ("multiple_sources_joined", "model.p.stg_b", "source.p.s1.t2") in got
    assert ("unused_source", "source.p.s2.t3", None) in got
    assert not any(r[0] == "direct_join_to_source" for r in got)


def test_rejoined_and_structure(spark, graph_folder):
    tri = {(r.parent, r.parent_and_child, r.child) for r in lineage.rejoined_upstream(spark, graph_folder).collect()}
    assert tri == {("model.p.stg_a", "model.p.int_c", "model.p.fct_d")}
    got = _rules(lineage.structure_rules(spark, graph_folder))
    assert ("root_model", "model.p.root_h", None) in got
    assert not any(r[1] == "model.p.off" for r in got)


def test_primary_key_and_coverage(spark, graph_folder):
    missing = {r.resource_id for r in lineage.missing_primary_key_tests(spark, graph_folder).collect()}
    assert "model.p.fct_d" not in missing and "model.p.fct_e" in missing
    cov = {r.layer: r for r in lineage.test_coverage(spark, graph_folder).collect()}
    assert (cov["all"].n_models, cov["all"].n_tests, cov["all"].n_tested_models) == (8, 2, 1)
    assert cov["all"].pct_tested == 12.5 and cov["all"].tests_per_model == 0.25
    doc = {r.layer: r for r in lineage.documentation_coverage(spark, graph_folder).collect()}
    assert doc["all"].pct == 12.5 and doc["staging"].pct == 50.0
