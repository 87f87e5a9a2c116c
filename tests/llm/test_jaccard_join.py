"""Near-duplicate groups against a comparison of all pairs, and components against a plain search."""

import random
import re
import zlib

import numpy as np

from strata.llm.components import components
from strata.llm.jaccard_join import (_by_place, _from_places, _meetings, _pairs_with_enough_left, keep_first_copies,
                                     near_duplicates)


def expected(rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {d: shingles(t) for d, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {d: (len(s), c) for (d, s), c in zip(sets.items(), smallest(sets, links))}


def smallest(ids, links):
    label = {i: i for i in ids}
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return [label[i] for i in ids]


def made_up_documents(seed):
    """Random texts, copies edited ever more, some on the edge of 0.8, and a passage that many share."""
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = words(40), [None, "", " \n", "one", "ONE", "one two", "a b c d e", "a b c d", "a  b\tc d e"]
    for size in (6, 11, 30, 63, 64, 70, 120, 130, 250, 256, 300, 515, 600, 1100):
        base = words(size)
        texts += [" ".join(base)] * 2
        for _ in range(7):
            copy = list(base)
            for _ in range(rng.randrange(1, 2 + size // 35)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(2)] = words(rng.randrange(1, 3))
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:round(size * 0.81)]))
    texts += [" ".join(words(rng.randrange(30, 150)) + passage) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_those_of_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_documents(seed)
        docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id LONG, text STRING, component_id STRING")
        want = expected(rows)
        assert {r[0]: tuple(r[1:]) for r in near_duplicates(docs).collect()} == want
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, c) in want.items() if d == c}


def short_text_entries(spark, rows):
    return spark.createDataFrame([(s, d, d, size, 16, size, left) for s, d, size, left in rows],
                                 "signature LONG, doc LONG, label LONG, size LONG, band LONG, filled LONG, left LONG")


def test_short_texts_meet_if_enough_is_left(spark):
    rng = random.Random(3)
    sizes = [rng.choice([1, 2, 5, 9, rng.randrange(10, 60), rng.randrange(60, 512)]) for _ in range(400)]
    rows = [(rng.randrange(3), d, size, rng.randrange(-(-size * 4 // 5), size + 1)) for d, size in enumerate(sizes)]
    want = {frozenset((a, b)) for s, a, size, left in rows for t, b, size_b, left_b in rows
            if a < b and s == t and min(size, size_b) * 100 >= max(size, size_b) * 80
            and min(left, left_b) * 180 >= (size + size_b) * 80}
    found = _pairs_with_enough_left(short_text_entries(spark, rows), 0.8).collect()
    assert len(want) > 100 and len(found) == len(want) and {frozenset(r) for r in found} == want


def test_a_large_group_without_enough_left_is_not_joined_in_pairs(spark):
    rows = [(1, d, 140 + d % 10, (140 + d % 10) * (82 if d % 50 else 90) // 100 + 1) for d in range(1000)]
    assert _meetings(short_text_entries(spark, rows), 0.8).count() < 1000


def test_packed_rows_return_and_compress_well():
    rows = np.zeros(500, [("doc", "<i8"), ("label", "<i8"), ("size", "<i4")])
    rows["doc"], rows["size"] = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 500), np.arange(500) % 300
    packed = _by_place(rows)
    assert (_from_places(packed, rows.dtype) == rows).all()
    assert len(zlib.compress(packed)) < 0.9 * len(zlib.compress(rows.tobytes()))
    assert len(_from_places(_by_place(rows[:0]), rows.dtype)) == 0


def test_repeated_and_missing_ids(spark):
    rng = random.Random(5)
    text = lambda: " ".join(f"w{rng.randrange(3000)}" for _ in range(200))
    near, alone, other = text(), text(), text()
    rows = [(1, near), (2, near + " x"), (1, alone), (None, near + " y"), (None, other), (4, other + " z"), (5, text()),
            (5, text()), (6, None), (6, None), (None, ""), (7, "a b c"), (7, "a b c"), (None, text())]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id LONG, text STRING, n_shingles INT")
    kept = sorted(((r.doc_id, r.text) for r in keep_first_copies(docs).collect()), key=str)
    want = [rows[i] for i in (0, 2, 5, 6, 7, 8, 9, 10, 11, 13)]
    assert kept == sorted(want, key=str)
    groups = near_duplicates(docs).collect()
    assert len(groups) == len(rows)
    assert sorted(r.component_id for r in groups if r.doc_id in (2, 4)) == [1, 4]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id LONG, text STRING")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(7, i) for i in range(20, 60)] + [(3, 59), (5, 5), (9, 8), (8, 9)]
    ids = sorted({i for link in links for i in link} - {5})
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a LONG, b LONG")).collect()}
    assert found == dict(zip(ids, smallest(ids, [x for x in links if x != (5, 5)])))
