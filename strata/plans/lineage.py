"""Audit of an analytics project's dependency graph: node layers, the edge
table, dependency paths and the structure, source, documentation, testing,
naming and directory rules, with exception filtering and impact analysis.

Input is the ``lineage_nodes`` table (one row per resource with its direct
dependencies).  Rules that need only direct edges run on the edge table;
only path rules expand paths, with a depth bound.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import all_paths, reach
from strata.session import work_path
from strata.sources.tables import read_table
from strata.sources.versioned import VersionedTable

LAYER_FOLDERS = ["staging", "base", "intermediate", "marts"]
# Name prefixes allowed in each layer, in the order they are reported.
LAYER_PREFIXES = {"staging": ["stg_"], "base": ["base_"], "intermediate": ["int_"], "marts": ["fct_", "dim_"]}


def raw_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lineage_nodes")


def prefix_layer(name: str = "resource_name"):
    expr = None
    for layer, prefixes in LAYER_PREFIXES.items():
        for p in prefixes:
            cond = F.col(name).startswith(p)
            expr = F.when(cond, F.lit(layer)) if expr is None else expr.when(cond, F.lit(layer))
    return expr


def folder_layer(path: str = "file_path"):
    dirs = F.slice(F.split(F.col(path), "/"), 1, F.greatest(F.size(F.split(F.col(path), "/")) - 1, F.lit(0)))
    hits = F.filter(dirs, lambda d: d.isin(LAYER_FOLDERS))
    return F.when(F.size(hits) > 0, F.element_at(hits, -1))


def directory(path: str = "file_path"):
    return F.regexp_replace(F.col(path), r"/[^/]*$", "")


def enabled_nodes(df: DataFrame) -> DataFrame:
    """Enabled nodes with layer (models only), prefix and folder layers, view flag and directory."""
    is_model = F.col("resource_type") == "model"
    return (df.filter(F.col("is_enabled"))
            .withColumn("prefix_layer", F.when(is_model, prefix_layer()))
            .withColumn("folder_layer", F.when(is_model, folder_layer()))
            .withColumn("layer", F.when(is_model, F.coalesce("prefix_layer", "folder_layer", F.lit("other"))))
            .withColumn("is_view_like", is_model & F.col("materialized").isin("view", "ephemeral"))
            .withColumn("dir", directory()))


def classify_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return enabled_nodes(raw_nodes(spark, folder)).select(
        "resource_id", "resource_type", "layer", "materialized", "is_described")


def direct_edges(nodes: DataFrame) -> DataFrame:
    """One row per (node, distinct parent); roots get a NULL parent; a test's last parent is primary."""
    n = nodes.filter(F.col("is_enabled")) if "is_enabled" in nodes.columns else nodes
    exploded = n.select("resource_id", "resource_type", "depends_on",
                        F.explode_outer(F.array_distinct("depends_on")).alias("direct_parent_id"))
    primary = F.when(F.col("resource_type") == "test",
                     F.coalesce(F.col("direct_parent_id") == F.element_at("depends_on", -1), F.lit(False))) \
        .otherwise(F.lit(True))
    return exploded.select("resource_id", "direct_parent_id", primary.alias("is_primary_relationship"))


def lineage_direct_edges(spark: SparkSession, folder: str) -> DataFrame:
    return direct_edges(raw_nodes(spark, folder))


DIRECT_EDGES_SQL = """
WITH n AS (SELECT * FROM lineage_nodes WHERE is_enabled),
e AS (SELECT DISTINCT resource_id, resource_type, depends_on, unnest(CASE WHEN len(depends_on) = 0 THEN [NULL]
        ELSE list_distinct(depends_on) END) AS direct_parent_id FROM n)
SELECT resource_id, direct_parent_id,
  CASE WHEN resource_type = 'test' THEN coalesce(direct_parent_id = depends_on[-1], false) ELSE true END
    AS is_primary_relationship
FROM e
"""


class Graph(NamedTuple):
    """Enabled nodes with attributes, and distinct direct edges joined to both ends."""

    nodes: DataFrame
    edges: DataFrame


def project_graph(spark: SparkSession, folder: str) -> Graph:
    nodes = enabled_nodes(raw_nodes(spark, folder))
    edges = direct_edges(nodes).filter(F.col("direct_parent_id").isNotNull()).select(
        F.col("resource_id").alias("child"), F.col("direct_parent_id").alias("parent")).distinct()
    c = nodes.select(*[F.col(x).alias(f"child_{x}") for x in ("resource_id", "resource_type", "layer",
                                                                "materialized", "is_view_like", "dir")])
    p = nodes.select(*[F.col(x).alias(f"parent_{x}") for x in ("resource_id", "resource_type", "layer",
                                                                 "materialized", "is_view_like", "source_name")])
    rel = edges.join(c, edges["child"] == c["child_resource_id"], "inner") \
        .join(p, edges["parent"] == p["parent_resource_id"], "inner")
    return Graph(nodes, rel)


def paths(graph: Graph, max_depth: int = 8, views_only: bool = False) -> DataFrame:
    """Dependency paths of all resources but tests; with ``views_only``, through views and ephemeral models only."""
    nodes, rel = graph
    dag = rel.filter((F.col("child_resource_type") != "test") & (F.col("parent_resource_type") != "test"))
    non_test = nodes.filter(F.col("resource_type") != "test").select(
        F.col("resource_id").alias("node"), "is_view_like")
    out = all_paths(dag.select("child", "parent"), non_test, max_depth, "is_view_like", views_only)
    return out.withColumnRenamed("all_flagged", "is_dependent_on_chain_of_views")


def lineage_all_paths(spark: SparkSession, folder: str, max_depth: int = 8) -> DataFrame:
    return paths(project_graph(spark, folder), max_depth)


def chained_views(spark: SparkSession, folder: str, threshold: int = 5, max_depth: int = 8,
                  graph: Graph | None = None) -> DataFrame:
    graph = graph or project_graph(spark, folder)
    models = graph.nodes.filter(F.col("resource_type") == "model").select(F.col("resource_id").alias("child"))
    p = paths(graph, max_depth, views_only=True)
    return p.filter(F.col("is_dependent_on_chain_of_views") & (F.col("distance") >= threshold)) \
        .join(models, "child", "left_semi").select("parent", "child", "distance", "path")


def project_nodes(spark: SparkSession, folder: str, graph: Graph | None = None) -> DataFrame:
    """The enabled nodes alone, from ``graph`` if it has been built."""
    return graph.nodes if graph else enabled_nodes(raw_nodes(spark, folder))


def _finding(df: DataFrame, rule: str, resource: str, related) -> DataFrame:
    rel = related if not isinstance(related, str) else F.col(related)
    return df.select(F.lit(rule).alias("rule"), F.col(resource).alias("resource_id"),
                     rel.cast("string").alias("related"))


def source_rules(spark: SparkSession, folder: str, graph: Graph | None = None) -> DataFrame:
    nodes, rel = graph or project_graph(spark, folder)
    rel = rel.filter(F.col("child_resource_type") != "test")
    from_source = F.col("parent_resource_type") == "source"
    per_child = rel.groupBy("child").agg(F.max(from_source.cast("int")).alias("_has_src"),
                                         F.max((F.col("parent_resource_type") == "model").cast("int")).alias("_has_model"))
    mixed = rel.filter(F.col("child_resource_type") == "model").join(
        per_child.filter((F.col("_has_src") == 1) & (F.col("_has_model") == 1)), "child", "left_semi")
    direct_join = _finding(mixed, "direct_join_to_source", "child", "parent")
    marts = _finding(rel.filter(from_source & F.col("child_layer").isin("marts", "intermediate")),
                     "marts_on_source", "child", "parent")
    model_kids = rel.filter(from_source & (F.col("child_resource_type") == "model"))
    busy = model_kids.groupBy("parent").agg(F.countDistinct("child").alias("_n")).filter("_n > 1")
    fanout = _finding(model_kids.join(busy, "parent", "left_semi"), "source_fanout", "parent", "child")
    src_parents = rel.filter(from_source)
    multi = src_parents.groupBy("child").agg(F.countDistinct("parent").alias("_n")).filter("_n > 1")
    joined = _finding(src_parents.join(multi, "child", "left_semi"), "multiple_sources_joined", "child", "parent")
    sources = nodes.filter(F.col("resource_type") == "source")
    unused = _finding(sources.join(rel.select(F.col("parent").alias("resource_id")), "resource_id", "left_anti"),
                      "unused_source", "resource_id", F.lit(None))
    return direct_join.unionByName(marts).unionByName(fanout).unionByName(joined).unionByName(unused).distinct()


def model_fanout(spark: SparkSession, folder: str, threshold: int = 3, graph: Graph | None = None) -> DataFrame:
    nodes, rel = graph or project_graph(spark, folder)
    consumers = rel.filter(F.col("child_resource_type").isin("model", "exposure", "metric")).select(
        F.col("parent").alias("resource_id"))
    leaves = nodes.filter(F.col("resource_type") == "model").join(consumers, "resource_id", "left_anti") \
        .select(F.col("resource_id").alias("child"))
    kids = rel.join(leaves, "child", "left_semi").select("parent", "child").distinct()
    return kids.groupBy("parent").agg(
        F.count("*").alias("n_leaf_children"),
        F.array_join(F.array_sort(F.collect_list("child")), ", ").alias("leaf_children"),
    ).filter(F.col("n_leaf_children") >= threshold)


def rejoined_upstream(spark: SparkSession, folder: str, graph: Graph | None = None) -> DataFrame:
    """Triangles a->b, b->c, a->c where b has exactly one direct child."""
    _, rel = graph or project_graph(spark, folder)
    e = rel.filter((F.col("child_resource_type") != "test") & (F.col("parent_resource_type") != "test")) \
        .select("parent", "child").distinct()
    single = e.groupBy("parent").agg(F.count("*").alias("_n")).filter("_n = 1").select(F.col("parent").alias("b"))
    ab = e.select(F.col("parent").alias("a"), F.col("child").alias("b")).join(single, "b", "left_semi")
    bc = e.select(F.col("parent").alias("b"), F.col("child").alias("c"))
    ac = e.select(F.col("parent").alias("a"), F.col("child").alias("c"))
    tri = ab.join(bc, "b").join(ac, ["a", "c"], "left_semi")
    return tri.select(F.col("a").alias("parent"), F.col("b").alias("parent_and_child"), F.col("c").alias("child"))


def structure_rules(spark: SparkSession, folder: str, graph: Graph | None = None) -> DataFrame:
    nodes, rel = graph or project_graph(spark, folder)
    models = nodes.filter(F.col("resource_type") == "model")
    roots = _finding(models.filter(F.size(F.coalesce("depends_on", F.array())) == 0), "root_model",
                     "resource_id", F.lit(None))
    stg = rel.filter((F.col("child_resource_type") == "model") & (F.col("child_layer") == "staging")
                     & (F.col("parent_resource_type") == "model"))
    on_stg = _finding(stg.filter(F.col("parent_layer") == "staging"), "staging_on_staging", "child", "parent")
    on_down = _finding(stg.filter(F.col("parent_layer").isin("intermediate", "marts")),
                       "staging_on_downstream", "child", "parent")
    expo = _finding(rel.filter((F.col("child_resource_type") == "exposure") & F.col("parent_is_view_like")),
                    "exposure_parent_view", "child", "parent")
    return roots.unionByName(on_stg).unionByName(on_down).unionByName(expo).distinct()


def apply_exceptions(findings: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Drop findings whose rule column is LIKE the rule pattern, or NULL."""
    out = findings
    for column, pattern in rules:
        out = out.filter(F.col(column).isNotNull() & ~F.col(column).like(pattern))
    return out


def findings_with_exceptions(spark: SparkSession, folder: str,
                             rules: Sequence[tuple[str, str]] = (("resource_id", "%tmp_%"),)) -> DataFrame:
    return apply_exceptions(structure_rules(spark, folder), rules)


def _tests_by_model(nodes: DataFrame) -> DataFrame:
    tests = nodes.filter(F.col("resource_type") == "test").select(
        "resource_id", "test_type", "column_name", F.element_at("depends_on", -1).alias("model_id"))
    models = nodes.filter(F.col("resource_type") == "model").select(F.col("resource_id").alias("model_id"))
    return tests.join(models, "model_id", "inner")


def documentation_coverage(spark: SparkSession, folder: str, graph: Graph | None = None) -> DataFrame:
    nodes = project_nodes(spark, folder, graph)
    models = nodes.filter(F.col("resource_type") == "model")
    aggs = [F.count("*").alias("n_models"), F.count_if(F.col("is_described")).alias("n_described")]
    per = models.groupBy("layer").agg(*aggs).unionByName(
        models.agg(*aggs).withColumn("layer", F.lit("all")))
    return per.select("layer", "n_models", "n_described",
                      F.round(F.try_divide(100.0 * F.col("n_described"), F.col("n_models")), 2).alias("pct"))


def undocumented_models(spark: SparkSession, folder: str, graph: Graph | None = None) -> DataFrame:
    """The models without a description, for their owners to write one."""
    nodes = project_nodes(spark, folder, graph)
    return nodes.filter((F.col("resource_type") == "model") & ~F.col("is_described")).select(
        "resource_id", "resource_name", F.col("layer").alias("model_type"))


def test_coverage(spark: SparkSession, folder: str, graph: Graph | None = None) -> DataFrame:
    nodes = project_nodes(spark, folder, graph)
    models = nodes.filter(F.col("resource_type") == "model").select("resource_id", "layer")
    n_tests = _tests_by_model(nodes).groupBy(F.col("model_id").alias("resource_id")).agg(F.count("*").alias("_t"))
    per_model = models.join(n_tests, "resource_id", "left").withColumn("_t", F.coalesce("_t", F.lit(0)))
    aggs = [F.count("*").alias("n_models"), F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("n_tests"),
            F.count_if(F.col("_t") > 0).alias("n_tested_models")]
    per = per_model.groupBy("layer").agg(*aggs).unionByName(
        per_model.agg(*aggs).withColumn("layer", F.lit("all")))
    return per.select("layer", "n_models", "n_tests", "n_tested_models",
                      F.round(F.try_divide(100.0 * F.col("n_tested_models"), F.col("n_models")), 2).alias("pct_tested"),
                      F.round(F.try_divide(F.col("n_tests").cast("double"), F.col("n_models")), 4)
                      .alias("tests_per_model"))


def missing_primary_key_tests(spark: SparkSession, folder: str, graph: Graph | None = None) -> DataFrame:
    nodes = project_nodes(spark, folder, graph)
    tests = _tests_by_model(nodes)
    per_col = tests.groupBy("model_id", "column_name").agg(
        F.count_if(F.col("test_type") == "unique").alias("_u"),
        F.count_if(F.col("test_type") == "not_null").alias("_nn"))
    keyed = per_col.filter((F.col("_u") == 1) & (F.col("_nn") == 1)).select(
        F.col("model_id").alias("resource_id"))
    totals = tests.groupBy(F.col("model_id").alias("resource_id")).agg(
        F.count_if(F.col("test_type") == "unique").alias("n_unique_tests"),
        F.count_if(F.col("test_type") == "not_null").alias("n_not_null_tests"))
    models = nodes.filter(F.col("resource_type") == "model").select("resource_id")
    return models.join(keyed, "resource_id", "left_anti").join(totals, "resource_id", "left").select(
        "resource_id", F.coalesce("n_unique_tests", F.lit(0)).cast("long").alias("n_unique_tests"),
        F.coalesce("n_not_null_tests", F.lit(0)).cast("long").alias("n_not_null_tests"))


def naming_violations(spark: SparkSession, folder: str, graph: Graph | None = None) -> DataFrame:
    nodes = project_nodes(spark, folder, graph).filter(
        (F.col("resource_type") == "model") & F.col("folder_layer").isNotNull())
    allowed = F.create_map(*[x for layer, ps in LAYER_PREFIXES.items() for x in (F.lit(layer), F.lit(", ".join(ps)))])
    ok = None
    for layer, ps in LAYER_PREFIXES.items():
        cond = F.col("folder_layer") == layer
        starts = None
        for p in ps:
            s = F.col("resource_name").startswith(p)
            starts = s if starts is None else starts | s
        term = cond & starts
        ok = term if ok is None else ok | term
    return nodes.filter(~ok).select("resource_id", "folder_layer", F.element_at(allowed, F.col("folder_layer")).alias("allowed"))


def misplaced_resources(spark: SparkSession, folder: str, graph: Graph | None = None) -> DataFrame:
    nodes, rel = graph or project_graph(spark, folder)
    models = nodes.filter(F.col("resource_type") == "model")
    stg_src = rel.filter((F.col("child_resource_type") == "model") & (F.col("child_layer") == "staging")
                         & (F.col("parent_resource_type") == "source"))
    fits = stg_src.withColumn("_ok", F.col("child_dir").endswith(F.concat(F.lit("/"), F.col("parent_source_name")))
                              | (F.col("child_dir") == F.col("parent_source_name")))
    per = fits.groupBy(F.col("child").alias("resource_id")).agg(
        F.max(F.col("_ok").cast("int")).alias("_ok"), F.min("parent_source_name").alias("_src"))
    staging_bad = models.join(per.filter("_ok = 0"), "resource_id").select(
        "resource_id", "resource_type", F.col("dir").alias("current_dir"),
        F.concat(F.lit("models/staging/"), F.col("_src")).alias("suggested_dir"))
    layer_bad = models.filter(F.col("prefix_layer").isNotNull() & (F.col("prefix_layer") != "staging")
                              & F.col("folder_layer").isNotNull() & (F.col("prefix_layer") != F.col("folder_layer"))) \
        .select("resource_id", "resource_type", F.col("dir").alias("current_dir"),
                F.concat(F.lit("models/"), F.col("prefix_layer")).alias("suggested_dir"))
    sources = nodes.filter((F.col("resource_type") == "source") & F.col("source_name").isNotNull()
                           & ~F.col("dir").endswith(F.concat(F.lit("/"), F.col("source_name")))).select(
        "resource_id", "resource_type", F.col("dir").alias("current_dir"),
        F.concat(F.lit("models/staging/"), F.col("source_name")).alias("suggested_dir"))
    model_dirs = models.select(F.col("resource_id").alias("_model"), F.col("dir").alias("_model_dir"))
    tests = nodes.filter(F.col("resource_type") == "test").withColumn("_model", F.element_at("depends_on", -1)) \
        .join(model_dirs, "_model", "inner").filter(F.col("dir") != F.col("_model_dir")).select(
        "resource_id", "resource_type", F.col("dir").alias("current_dir"), F.col("_model_dir").alias("suggested_dir"))
    return staging_bad.unionByName(layer_bad).unionByName(sources).unionByName(tests)


def dangling_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_nodes(spark, folder)
    enabled = raw.filter(F.col("is_enabled"))
    deps = enabled.select("resource_id", F.explode(F.array_distinct("depends_on")).alias("missing_parent"))
    live = enabled.select(F.col("resource_id").alias("missing_parent"))
    dangling = deps.join(live, "missing_parent", "left_anti")
    known = raw.select(F.col("resource_id").alias("missing_parent"), F.lit(True).alias("_known")).distinct()
    return dangling.join(known, "missing_parent", "left").select(
        "resource_id", "missing_parent", F.coalesce("_known", F.lit(False)).alias("parent_exists"))


DANGLING_SQL = """
WITH e AS (SELECT * FROM lineage_nodes WHERE is_enabled),
d AS (SELECT DISTINCT resource_id, unnest(depends_on) AS missing_parent FROM e)
SELECT resource_id, missing_parent, missing_parent IN (SELECT resource_id FROM lineage_nodes) AS parent_exists
FROM d WHERE missing_parent NOT IN (SELECT resource_id FROM e)
"""


def impact(spark: SparkSession, folder: str, seeds: Sequence[str] | None = None, direction: str = "down",
           depth: int | None = None) -> DataFrame:
    """Ancestors (up), descendants (down) or descendants with all their ancestors (both).

    Default seeds are every enabled source, a set derived from the data.
    """
    nodes = enabled_nodes(raw_nodes(spark, folder))
    edges = direct_edges(nodes).filter(F.col("direct_parent_id").isNotNull()).select(
        F.col("resource_id").alias("child"), F.col("direct_parent_id").alias("parent")).distinct()
    if seeds is None:
        start = nodes.filter(F.col("resource_type") == "source").select(F.col("resource_id").alias("seed"))
    else:
        start = spark.createDataFrame([(s,) for s in seeds], "seed string")
    start = start.select("seed", F.col("seed").alias("node"), F.lit(0).alias("distance"))
    down = edges.select(F.col("parent").alias("src"), F.col("child").alias("dst"))
    up = edges.select(F.col("child").alias("src"), F.col("parent").alias("dst"))
    if direction == "up":
        out = reach(up, start, depth)
    elif direction == "down":
        out = reach(down, start, depth)
    elif direction == "both":
        below = reach(down, start, depth)
        out = reach(up, below, depth)
    else:
        raise ValueError(f"unknown direction {direction!r}")
    return out.select("seed", F.col("node").alias("resource_id"), F.col("distance").cast("int"))


SOURCE_RULES = ["direct_join_to_source", "marts_on_source", "source_fanout", "multiple_sources_joined", "unused_source"]
STRUCTURE_RULES = ["root_model", "staging_on_staging", "staging_on_downstream", "exposure_parent_view"]


def project_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run every rule on the project and report how many findings each has.

    The graph is built once and stored; all rules read it from there.  Each
    rule's findings become the current version of its own table below ``root``, and so do the
    resources in the wrong folder, which are listed but not reported as a rule.
    """
    root = root or work_path(spark, "lineage_project_audit")
    stored = lambda name, df: VersionedTable(spark, os.path.join(root, name)).write(df)
    graph = Graph(*[stored(name, df) for name, df in project_graph(spark, folder)._asdict().items()])
    run = lambda job: job(spark, folder, graph=graph)
    sources, structure = stored("source_rules", run(source_rules)), stored("structure_rules", run(structure_rules))
    whole = lambda coverage, part: coverage.filter((F.col("layer") == "all") & (F.col(part) < F.col("n_models")))
    findings = {
        **{rule: sources.filter(F.col("rule") == rule) for rule in SOURCE_RULES},
        **{rule: structure.filter(F.col("rule") == rule) for rule in STRUCTURE_RULES},
        "model_fanout": run(model_fanout), "rejoined_upstream": run(rejoined_upstream),
        "chained_views": run(chained_views), "missing_primary_key_tests": run(missing_primary_key_tests),
        "naming_violations": run(naming_violations), "undocumented_models": run(undocumented_models),
        "documentation_coverage": whole(run(documentation_coverage), "n_described"),
        "test_coverage": whole(run(test_coverage), "n_tested_models")}
    misplaced = stored("misplaced_resources", run(misplaced_resources))
    for kind in ("model", "source", "test"):
        stored(f"misplaced_{kind}s", misplaced.filter(F.col("resource_type") == kind))
    counts = [stored(rule, df).agg(F.lit(rule).alias("rule"), F.count("*").alias("n_findings"))
              for rule, df in findings.items()]
    return reduce(DataFrame.union, counts).withColumn(
        "status", F.when(F.col("n_findings") > 0, "warn").otherwise("pass"))


PROJECT_AUDIT_SQL = """
WITH RECURSIVE split AS (
  SELECT *, string_split(file_path, '/') AS parts,
    CASE WHEN starts_with(resource_name, 'stg_') THEN 'staging' WHEN starts_with(resource_name, 'base_') THEN 'base'
         WHEN starts_with(resource_name, 'int_') THEN 'intermediate'
         WHEN starts_with(resource_name, 'fct_') OR starts_with(resource_name, 'dim_') THEN 'marts' END AS named
  FROM lineage_nodes WHERE is_enabled),
placed AS (SELECT *, list_filter(parts[1:len(parts) - 1],
    lambda d: d IN ('staging', 'base', 'intermediate', 'marts'))[-1] AS located FROM split),
n AS (SELECT *, resource_type AS kind, resource_type = 'model' AS is_model, coalesce(named, located, 'other') AS layer,
    resource_type = 'model' AND materialized IN ('view', 'ephemeral') AS is_view FROM placed),
pairs AS (SELECT DISTINCT resource_id AS child, unnest(depends_on) AS parent FROM n),
e AS (SELECT child, parent, c.kind AS ck, p.kind AS pk, CASE WHEN c.is_model THEN c.layer END AS cl,
        CASE WHEN p.is_model THEN p.layer END AS pl, p.is_view AS from_view
      FROM pairs JOIN n c ON child = c.resource_id JOIN n p ON parent = p.resource_id),
u AS (SELECT * FROM e WHERE ck <> 'test'),
g AS (SELECT * FROM u WHERE pk <> 'test'),
chain AS (SELECT child, ck, 1 AS hops FROM g WHERE from_view
  UNION ALL SELECT g.child, g.ck, hops + 1 FROM chain JOIN g ON g.parent = chain.child AND g.from_view WHERE hops < 8),
tests AS (SELECT t.*, depends_on[-1] AS model FROM n t WHERE kind = 'test' AND depends_on[-1] IN (SELECT resource_id FROM n WHERE is_model)),
keyed AS (SELECT model FROM tests GROUP BY model, column_name
  HAVING count(*) FILTER (WHERE test_type = 'unique') = 1 AND count(*) FILTER (WHERE test_type = 'not_null') = 1),
found AS (
  SELECT 'direct_join_to_source' AS rule, (SELECT count(*) FROM u WHERE ck = 'model'
    AND child IN (SELECT child FROM u WHERE pk = 'source') AND child IN (SELECT child FROM u WHERE pk = 'model')) AS k
  UNION ALL SELECT 'marts_on_source', (SELECT count(*) FROM u WHERE pk = 'source' AND cl IN ('marts', 'intermediate'))
  UNION ALL SELECT 'source_fanout', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM u
    WHERE pk = 'source' AND ck = 'model' GROUP BY parent HAVING count(*) > 1))
  UNION ALL SELECT 'multiple_sources_joined', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM u
    WHERE pk = 'source' GROUP BY child HAVING count(*) > 1))
  UNION ALL SELECT 'unused_source', (SELECT count(DISTINCT resource_id) FROM n WHERE kind = 'source' AND resource_id NOT IN (SELECT parent FROM u))
  UNION ALL SELECT 'root_model', (SELECT count(DISTINCT resource_id) FROM n WHERE is_model AND coalesce(len(depends_on), 0) = 0)
  UNION ALL SELECT 'staging_on_staging', (SELECT count(*) FROM u WHERE cl = 'staging' AND pl = 'staging')
  UNION ALL SELECT 'staging_on_downstream', (SELECT count(*) FROM u WHERE cl = 'staging' AND pl IN ('intermediate', 'marts'))
  UNION ALL SELECT 'exposure_parent_view', (SELECT count(*) FROM u WHERE ck = 'exposure' AND from_view)
  UNION ALL SELECT 'model_fanout', (SELECT count(*) FROM (SELECT parent FROM e WHERE child IN (SELECT resource_id FROM n
    WHERE is_model) AND child NOT IN (SELECT parent FROM e WHERE ck IN ('model', 'exposure', 'metric'))
    GROUP BY parent HAVING count(*) >= 3))
  UNION ALL SELECT 'rejoined_upstream', (SELECT count(*) FROM g ab JOIN g bc ON ab.child = bc.parent
    JOIN g ac ON ac.parent = ab.parent AND ac.child = bc.child
    WHERE ab.child IN (SELECT parent FROM g GROUP BY 1 HAVING count(*) = 1))
  UNION ALL SELECT 'chained_views', (SELECT count(*) FROM chain WHERE ck = 'model' AND hops >= 5)
  UNION ALL SELECT 'missing_primary_key_tests', (SELECT count(*) FROM n WHERE is_model AND resource_id NOT IN (SELECT model FROM keyed))
  UNION ALL SELECT 'naming_violations', (SELECT count(*) FROM n WHERE is_model AND located IS NOT NULL AND named IS DISTINCT FROM located)
  UNION ALL SELECT 'undocumented_models', (SELECT count(*) FROM n WHERE is_model AND NOT is_described)
  UNION ALL SELECT 'documentation_coverage', (SELECT CAST(count(*) > 0 AS INT) FROM n WHERE is_model AND is_described IS NOT TRUE)
  UNION ALL SELECT 'test_coverage', (SELECT CAST(count(*) > 0 AS INT) FROM n WHERE is_model AND resource_id NOT IN (SELECT model FROM tests)))
SELECT rule, CAST(k AS BIGINT) AS n_findings, CASE WHEN k > 0 THEN 'warn' ELSE 'pass' END AS status FROM found
"""
