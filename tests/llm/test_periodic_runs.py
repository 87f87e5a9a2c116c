"""Periodic runs against a comparison of every word with those after it."""

import hashlib
import random
import re

import numpy as np

from strata.llm import periodic_runs
from strata.llm.periodic_runs import batch_runs, run_summary, runs


def expected(words, length=2):
    """(start, end, period) of all runs, by the definition."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                end = i + period
                if end - start >= max(length, 2 * period):
                    found.setdefault((start, end), period)
                start = i + 1
    return sorted((a, b, p) for (a, b), p in found.items())


def test_runs_of_short_sequences():
    rng = random.Random(1)
    for _ in range(800):
        words = [rng.randrange(1, rng.choice([2, 3, 5])) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.3:
            words = (words[:rng.randrange(1, len(words) + 1)] * 30)[:60]
        start, end, period = runs(np.array(words, np.int64))
        assert sorted(zip(start.tolist(), end.tolist(), period.tolist())) == expected(words)


def summary(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = sorted(expected(words, 12), key=lambda r: (r[0], r[2]))
    drop = {i for a, b, p in found for i in range(a + p, b)}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    best = min(((a - b, a, p) for a, b, p in found), default=None)
    longest = (best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4
    return (len(found), *longest, digest("".join(f"{a},{b - a},{p}\n" for a, b, p in found)),
            digest(" ".join(w for i, w in enumerate(words) if i not in drop)))


def test_stretches_in_several_trees(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_TREE_WORDS", 40)
    rng, texts = random.Random(3), []
    for _ in range(60):
        part = [rng.randrange(500) for _ in range(rng.randrange(1, 9))]
        texts.append([rng.randrange(500) for _ in range(rng.randrange(20))] + part * rng.randrange(7))
    of_text = np.repeat(np.arange(60), [len(t) for t in texts])
    found = batch_runs(np.array(sum(texts, []), np.uint64), of_text, 12)
    first = np.cumsum([0] + [len(t) for t in texts])
    want = [(first[i] + a, first[i] + b, p) for i, t in enumerate(texts) for a, b, p in expected(t, 12)]
    assert sorted(map(tuple, found.tolist())) == want


def test_summary_of_texts(spark):
    rng = random.Random(2)
    words = lambda n, k=400: [f"w{rng.randrange(k)}é" for _ in range(n)]
    texts = [None, "", " \t\n", "one", "la " * 500, "A a " * 6, "A a " * 5 + "A", "a b " * 20, "x " * 11]
    for i in range(120):
        part = words(rng.randrange(1, 30))
        texts.append(" ".join(words(rng.randrange(60)) + part * rng.randrange(1, 6) + part[:rng.randrange(30)]
                              + words(rng.randrange(40), rng.choice([2, 400]))).replace(" ", "\n", i % 3))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, "one", 0), (None, "b c " * 9, 0)]
    found = run_summary(spark.createDataFrame(rows, "doc_id LONG, text STRING, runs INT")).collect()
    want = [(i, *summary(t)) for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert run_summary(spark.createDataFrame([], "doc_id LONG, text STRING")).count() == 0
