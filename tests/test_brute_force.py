"""Jobs without reference SQL, checked against plain Python over the raw rows."""

import datetime as dt
import re
from html.parser import HTMLParser

from strata.plans import lineage, posts
from strata.streaming import jobs
from tests.conftest import duck_rows


def _current_customers(folder):
    cols, rows = duck_rows(folder, "SELECT DISTINCT lsn, op, after, before FROM customer_cdc "
                                   "WHERE after IS NOT NULL OR before IS NOT NULL ORDER BY lsn")
    state = {}
    for lsn, op, after, before in rows:
        image = before if op == "d" else after
        if image is None or image["id"] is None:
            continue
        state[image["id"]] = (op, after)
    return {k: a for k, (op, a) in state.items() if op != "d"}


def test_alert_routing(spark, folder, tmp_path):
    cur = _current_customers(folder)
    _, rows = duck_rows(folder, "SELECT DISTINCT rating_id, user_id, stars, channel FROM ratings")
    want = {}
    for rid, user, stars, channel in rows:
        if stars is None or user is None or user not in cur:
            want[rid] = ("fallback", None)
        elif cur[user]["club_status"] == "platinum" and stars <= 2:
            c = cur[user]
            want[rid] = ("alert", f"{c['first_name']} {c['last_name']} ({user}) rated {stars} on {channel or 'unknown'}")
    got = {r.rating_id: (r.route, r.message) for r in jobs.low_rating_alerts(spark, folder, root=str(tmp_path)).collect()}
    assert got == want


def _nodes(folder):
    cols, rows = duck_rows(folder, "SELECT * FROM lineage_nodes WHERE is_enabled")
    return {r[0]: dict(zip(cols, r)) for r in rows}


def test_chained_views(spark, folder):
    nodes = {k: n for k, n in _nodes(folder).items() if n["resource_type"] != "test"}
    view = lambda k: nodes[k]["resource_type"] == "model" and nodes[k]["materialized"] in ("view", "ephemeral")
    kids = {}
    for n in nodes.values():
        for p in set(n["depends_on"] or []):
            if p in nodes:
                kids.setdefault(p, set()).add(n["resource_id"])
    want, frontier = [], [[x] for x in nodes]
    for d in range(1, 9):
        frontier = [p + [c] for p in frontier for c in kids.get(p[-1], ())]
        want += [tuple(p) for p in frontier if d >= 5 and nodes[p[-1]]["resource_type"] == "model"
                 and all(view(x) for x in p[:-1])]
    got = [tuple(r.path) for r in lineage.chained_views(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_naming_violations(spark, folder):
    allowed = {"staging": ["stg_"], "base": ["base_"], "intermediate": ["int_"], "marts": ["fct_", "dim_"]}
    want = {}
    for k, n in _nodes(folder).items():
        if n["resource_type"] != "model":
            continue
        dirs = [d for d in n["file_path"].split("/")[:-1] if d in allowed]
        if dirs and not any(n["resource_name"].startswith(p) for p in allowed[dirs[-1]]):
            want[k] = (dirs[-1], ", ".join(allowed[dirs[-1]]))
    got = {r.resource_id: (r.folder_layer, r.allowed) for r in lineage.naming_violations(spark, folder).collect()}
    assert got == want


def test_exceptions_filter(spark, folder):
    findings = lineage.structure_rules(spark, folder).collect()
    kept = {(r.rule, r.resource_id, r.related) for r in lineage.findings_with_exceptions(
        spark, folder, rules=[("resource_id", "%model_1%"), ("related", "%stg%")]).collect()}
    want = {(r.rule, r.resource_id, r.related) for r in findings
            if "model_1" not in r.resource_id and r.related is not None and "stg" not in r.related}
    assert kept == want


class _Rows(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.rows, self.cur, self.cell, self.in_td = [], None, None, False

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.cur = []
        elif tag == "td" and self.cur is not None:
            self.in_td, self.cell = True, []
        elif tag == "th" and self.cur is not None:
            self.cur.append(None)

    def handle_endtag(self, tag):
        if tag == "td" and self.in_td:
            self.cur.append("".join(self.cell).strip())
            self.in_td = False
        elif tag == "tr" and self.cur is not None:
            if len(self.cur) == 4 and None not in self.cur:
                self.rows.append(self.cur)
            self.cur = None

    def handle_data(self, data):
        if self.in_td:
            self.cell.append(data)

    def handle_entityref(self, name):
        if self.in_td:
            self.cell.append(f"&{name};")

    def handle_charref(self, name):
        if self.in_td:
            self.cell.append(f"&#{name};")


def test_match_results(spark, folder):
    _, rows = duck_rows(folder, posts._LATEST_SQL.replace("SELECT *", "SELECT id, content"))
    want = []
    for pid, content in rows:
        if not content:
            continue
        p = _Rows()
        p.feed(content)
        for i, (d, home, score, away) in enumerate(p.rows, start=1):
            try:
                day = dt.datetime.strptime(d, "%d-%m-%Y").date()
            except ValueError:
                day = None
            m = re.fullmatch(r"\s*(\d+)\s*-\s*(\d+)\s*", score)
            want.append((pid, i, day, home, int(m.group(1)) if m else None, int(m.group(2)) if m else None, away))
    got = [(r.post_id, r.row_no, r.match_date, r.home_team, r.home_goals, r.away_goals, r.away_team)
           for r in posts.match_results(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


LAYERS = ["staging", "base", "intermediate", "marts"]
PREFIX = [("stg_", "staging"), ("base_", "base"), ("int_", "intermediate"), ("fct_", "marts"), ("dim_", "marts")]


def _layer(n):
    if n["resource_type"] != "model":
        return None
    for p, layer in PREFIX:
        if n["resource_name"].startswith(p):
            return layer
    dirs = [d for d in n["file_path"].split("/")[:-1] if d in LAYERS]
    return dirs[-1] if dirs else "other"


def test_classify_all_nodes(spark, folder):
    want = {k: _layer(n) for k, n in _nodes(folder).items()}
    got = {r.resource_id: r.layer for r in lineage.classify_nodes(spark, folder).collect()}
    assert got == want


def test_misplaced_models_and_tests(spark, folder):
    nodes = _nodes(folder)
    dir_of = lambda n: n["file_path"].rsplit("/", 1)[0]
    want = set()
    for k, n in nodes.items():
        if n["resource_type"] == "model":
            prefix = next((layer for p, layer in PREFIX if n["resource_name"].startswith(p)), None)
            dirs = [d for d in n["file_path"].split("/")[:-1] if d in LAYERS]
            folder_layer = dirs[-1] if dirs else None
            if prefix == "staging":
                srcs = [nodes[p]["source_name"] for p in set(n["depends_on"] or [])
                        if p in nodes and nodes[p]["resource_type"] == "source"]
                if srcs and not any(dir_of(n).endswith("/" + s) or dir_of(n) == s for s in srcs):
                    want.add(k)
            elif prefix and folder_layer and prefix != folder_layer:
                want.add(k)
        elif n["resource_type"] == "test" and n["depends_on"]:
            m = nodes.get(n["depends_on"][-1])
            if m and m["resource_type"] == "model" and dir_of(m) != dir_of(n):
                want.add(k)
        elif n["resource_type"] == "source" and n["source_name"] and not dir_of(n).endswith("/" + n["source_name"]):
            want.add(k)
    got = {r.resource_id for r in lineage.misplaced_resources(spark, folder).collect()}
    assert got == want


def test_comment_text(spark, folder):
    from strata.functions.html import text_of
    _, rows = duck_rows(folder, posts._LATEST_SQL.replace("SELECT *", "SELECT id, comments"))
    want = sorted((c["id"], pid, text_of(c["content"])) for pid, cm in rows if cm and cm["comments"]
                  for c in cm["comments"] if c["content"] is not None)
    got = sorted((r.comment_id, r.post_id, r.text) for r in posts.comments_flat(spark, folder).collect())
    assert got == want


def test_landed_and_enriched_rows(spark, folder, tmp_path):
    from strata.plans import ratings
    from pyspark.sql import functions as F
    landed = jobs.ratings_to_table(spark, folder, root=str(tmp_path / "land"))
    want = ratings.raw_ratings(spark, folder).withColumn("msg_len", F.length(F.trim("message")).cast("int"))
    assert landed.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(landed.select(*want.columns)).count() == 0
    txn = jobs.txn_enrichment(spark, folder, root=str(tmp_path / "txn"))
    cols, rows = duck_rows(folder, "SELECT business_id, title, genre, email_address, card_number, timestamp, amount "
                                   "FROM business_txns JOIN businesses USING (business_id)")
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, txn.select(*cols).collect()), key=key) == sorted(map(tuple, rows), key=key)
