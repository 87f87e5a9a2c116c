"""Benchmark search against a plain search of every window."""

import hashlib
import re

from strata.llm.decontaminate import benchmark_overlap, drop_contaminated, find_benchmark_text
from tests.llm.conftest import table_folder

LONG = " ".join(f"w{i}" for i in range(30))
# Invented texts: an item cut at its edges, a repeated item, a one-word item, NULLs and odd characters.
ITEMS = [(1, LONG), (2, "Solo"), (3, None), (4, ""), (5, LONG), (None, "w1 w2"), (6, "été, NOËL dix"), (7, "a b a b a b a b a b a b")]
DOCS = [(1, f"x {LONG} y"), (2, " ".join(LONG.split()[3:13])), (3, " ".join(LONG.split()[3:12])), (4, None), (5, ""),
        (6, "one SOLO. two"), (7, "L'été nOËL"), (8, "été;noËl dix"), (9, "a b " * 9), (10, "p " * 3000 + LONG + " q" * 900),
        (11, f"x {LONG} y"), (12, "?!"), (13, "only w1 w2")]


def expected(docs, items, window=10):
    low = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    tests = {}
    for item, text in items:
        words = low(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            tests.setdefault(tuple(words[i:i + window]), set()).update([] if item is None else [str(item)])
    out = {}
    for doc, text in docs:
        words, hit, found = low(text), set(), set()
        for i in range(len(words)):
            for n in range(1, window + 1):
                if i + n <= len(words) and (names := tests.get(tuple(words[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= names
        out[doc] = (len(words), len(hit), len(found),
                    hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def test_every_window_is_found(spark, tmp_path):
    folder = table_folder(spark, tmp_path, documents=(DOCS, "doc_id LONG, text STRING"),
                          benchmark=(ITEMS, "item_id LONG, text STRING"))
    assert {r[0]: tuple(r[1:]) for r in benchmark_overlap(spark, folder).collect()} == expected(DOCS, ITEMS)


def test_blocks_of_test_strings_and_clashing_columns(spark):
    docs = spark.createDataFrame([(*d, "old") for d in DOCS], "doc_id LONG, text STRING, items STRING")
    items = spark.createDataFrame(ITEMS, "item_id LONG, text STRING")
    found = find_benchmark_text(docs, items, keep_text=False, block_size=4).collect()
    want = expected(DOCS, ITEMS)
    assert {r.doc_id: (r.n_words, sum(b - a for a, b in r.hit_spans), len(r["items"])) for r in found} == {
        k: v[:3] for k, v in want.items()}
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, v in want.items() if not v[4]}


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{k} LONG, text STRING") for k in ("doc_id", "item_id"))
    assert find_benchmark_text(docs, items).count() == 0
    some = spark.createDataFrame(DOCS, "doc_id LONG, text STRING")
    assert drop_contaminated(some, items).count() == len(DOCS)
