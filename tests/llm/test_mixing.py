"""Mixing against a plain version of sharing out the targets."""

import random
import re

import pytest

from strata.llm.mixing import document_mix, mix_sources, repeat_by_mix
from tests.llm.conftest import table_folder

SCHEMA = "doc_id LONG, text STRING, source STRING, taken STRING"
LABELS = "doc_id LONG, quality INT, toxic INT"


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, fixed = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        got = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if got[s] > most * sizes[s]]
        if not over:
            return got | fixed
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_are_met(spark, tmp_path, seed):
    rng = random.Random(seed)
    sources = [None, "", "é", "z", "a", "b", "B"][:rng.randrange(3, 8)]
    rows = [(i, rng.choice([None, "", " \n"]) if i % 17 == 0 else "w  " * rng.randrange(1, 60), rng.choice(
        [*sources, "hot", "hot", "hot"]), "x") for i in range(400)] + [(999, None, "empty", "x")]
    labels = [(i, i % 2, 0) for i in range(0, 400, 3)] + [(0, 1, 0)]
    folder = table_folder(spark, tmp_path, documents=(rows, SCHEMA), labels=(labels, LABELS))
    found = {r.doc_id: r for r in document_mix(spark, folder).collect()}
    assert len(found) == len(rows)
    size = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in rows}
    sizes, taken = {}, {}
    for d, _, s, _ in rows:
        assert found[d].size == size[d] and 0 <= found[d].taken <= 2 * size[d]
        sizes[s] = sizes.get(s, 0) + size[d]
        taken[s] = taken.get(s, 0) + found[d].taken
    want = targets(sizes)
    for d, _, s, _ in rows:
        assert found[d].source_size == sizes[s] and found[d].target == pytest.approx(want[s])
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = {r.doc_id: r.taken for r in document_mix(spark, folder).collect()}
    assert again == {d: r.taken for d, r in found.items()}

    docs, marks = (spark.createDataFrame(*x) for x in ((rows, SCHEMA), (labels, LABELS)))
    mixed = repeat_by_mix(docs, marks)
    assert mixed.columns == docs.columns
    times = [r.doc_id for r in mixed.collect()]
    assert all(abs(times.count(d) - r.taken / r.size) <= 0.5 for d, r in found.items() if r.size)


def test_good_documents_come_first(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'s' AS source", "10L AS size", "id % 2 AS good")
    found = mix_sources(docs, share=0.5, quality=docs.good * 3 + 1.0).groupBy("good").sum("taken").collect()
    share = {r.good: r[1] for r in found}
    assert share[1] > 1.8 * share[0] and sum(share.values()) == 20_000


def test_empty_tables(spark, tmp_path):
    folder = table_folder(spark, tmp_path, documents=([], SCHEMA), labels=([], LABELS))
    assert document_mix(spark, folder).count() == 0
