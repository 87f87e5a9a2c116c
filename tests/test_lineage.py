from collections import deque

import pytest

from strata.plans import lineage
from tests.conftest import assert_same, duck_rows


def _nodes(folder):
    cols, rows = duck_rows(folder, "SELECT * FROM lineage_nodes")
    return [dict(zip(cols, r)) for r in rows]


def test_direct_edges(spark, folder):
    assert_same(lineage.lineage_direct_edges(spark, folder), folder, lineage.DIRECT_EDGES_SQL)


def test_dangling(spark, folder):
    assert_same(lineage.dangling_dependencies(spark, folder), folder, lineage.DANGLING_SQL)


def test_paths_brute_force(spark, folder):
    nodes = {n["resource_id"]: n for n in _nodes(folder) if n["is_enabled"] and n["resource_type"] != "test"}
    kids = {}
    for n in nodes.values():
        for p in set(n["depends_on"] or []):
            if p in nodes:
                kids.setdefault(p, set()).add(n["resource_id"])
    want = [(x, x, 0) for x in nodes]
    frontier = [[x] for x in nodes]
    for d in range(1, 9):
        frontier = [path + [c] for path in frontier for c in sorted(kids.get(path[-1], ()))]
        want += [(p[0], p[-1], d) for p in frontier]
    got = [(r.parent, r.child, r.distance) for r in lineage.lineage_all_paths(spark, folder).collect()]
    assert sorted(got) == sorted(want)
    for r in lineage.lineage_all_paths(spark, folder).filter("distance > 0").collect():
        view = all(nodes[x]["resource_type"] == "model" and nodes[x]["materialized"] in ("view", "ephemeral")
                   for x in r.path[:-1])
        assert r.is_dependent_on_chain_of_views == view


def test_impact_matches_bfs(spark, folder):
    nodes = {n["resource_id"]: n for n in _nodes(folder) if n["is_enabled"]}
    kids = {}
    for n in nodes.values():
        for p in set(n["depends_on"] or []):
            kids.setdefault(p, set()).add(n["resource_id"])
    got = {(r.seed, r.resource_id): r.distance for r in lineage.impact(spark, folder).collect()}
    want = {}
    for s in [k for k, n in nodes.items() if n["resource_type"] == "source"]:
        dist = {s: 0}
        q = deque([s])
        while q:
            x = q.popleft()
            for c in kids.get(x, ()):
                if c not in dist:
                    dist[c] = dist[x] + 1
                    q.append(c)
        want.update({(s, k): v for k, v in dist.items()})
    assert got == want


def test_classify_and_rules_run(spark, folder):
    layers = {r.resource_id: r.layer for r in lineage.classify_nodes(spark, folder).collect()}
    for n in _nodes(folder):
        if n["is_enabled"] and n["resource_type"] == "model" and n["resource_name"].startswith("stg_"):
            assert layers[n["resource_id"]] == "staging"
    for job in (lineage.source_rules, lineage.model_fanout, lineage.rejoined_upstream, lineage.structure_rules,
                lineage.findings_with_exceptions, lineage.documentation_coverage, lineage.test_coverage,
                lineage.missing_primary_key_tests, lineage.naming_violations, lineage.misplaced_resources,
                lineage.chained_views):
        job(spark, folder).collect()


def test_coverage_totals(spark, folder):
    doc = {r.layer: r for r in lineage.documentation_coverage(spark, folder).collect()}
    _, rows = duck_rows(folder, "SELECT count(*), count(*) FILTER (WHERE is_described) FROM lineage_nodes "
                                "WHERE is_enabled AND resource_type = 'model'")
    assert (doc["all"].n_models, doc["all"].n_described) == rows[0]
    assert sum(r.n_models for k, r in doc.items() if k != "all") == rows[0][0]
