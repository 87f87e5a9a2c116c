"""Repeated passages against a search of all runs of words."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from strata.llm.repeated_passages import minimisers, repeated_passages


def expected(rows, length):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for d, t in rows}
    where = defaultdict(set)
    for d, w in words.items():
        for i in range(len(w) - length + 1):
            where[tuple(w[i:i + length])].add(d)
    return {(d, i + k) for d, w in words.items() for i in range(len(w) - length + 1)
            if len(where[tuple(w[i:i + length])]) > 1 for k in range(length)}


@pytest.mark.parametrize("length", [20, 50])
def test_shared_passages_are_found(spark, length):
    rng = random.Random(length)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    shared = [words(length + extra) for extra in (0, 1, 7, 30, 200)] + [words(length - 1)]
    texts = [None, "", "short text", " ".join(words(30) * 9), " ".join(["line"] * 400)]
    for i in range(150):
        parts = [words(rng.randrange(0, 120)), rng.choice(shared), words(rng.randrange(0, 90))]
        texts.append(" ".join(sum(parts + [shared[0]] * (i % 3 == 0) + [words(5), shared[3]] * (i % 7 == 0), [])))
    texts += texts[20:23] + [" ".join(words(900)) for _ in range(20)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id LONG, text STRING, start INT")
    found = repeated_passages(docs, length).collect()
    got = {(r.doc_id, i) for r in found for i in range(r.start, r.end)}
    want = expected(rows, length)
    assert got == want
    assert all(r.other_doc_id != r.doc_id and r.n_words == r.end - r.start >= length for r in found)


def test_passages_that_end_in_a_common_line(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    texts, line = [], words(20)
    for _ in range(60):
        passage = words(35) + line
        texts += [words(30) + passage + words(30) for _ in range(2)] + [words(60) + line + words(40)]
    rows = list(enumerate(map(" ".join, texts)))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {(r.doc_id, i) for r in found for i in range(r.start, r.end)} == expected(rows, 50)


def test_minimisers_are_the_smallest_of_each_run():
    values = np.random.default_rng(0).integers(0, 1 << 62, 200).astype(np.uint64)
    for window in (1, 2, 7, 64):
        assert minimisers(values, window).tolist() == [i + int(values[i:i + window].argmin())
                                                       for i in range(len(values) - window + 1)]


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id LONG, text STRING")).count() == 0
