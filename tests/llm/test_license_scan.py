"""Licence scans against a plain search with Python's regular expressions."""

import random
import re

from strata.llm.license_rules import RULES
from strata.llm.license_scan import document_licenses, scan_licenses
from tests.llm.conftest import table_folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text):
    """Labels and phrase starts, comparing every match with all others."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    plain = " " + " ".join(words) + " "
    found = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", plain):
            start = plain[:m.start()].count(" ") - 1
            found.append((start, start + m[0].count(" ") + 1, rule, order))

    def covered(a):
        return any(b[0] <= a[0] and b[1] >= a[1] and b[2].priority >= a[2].priority and b is not a
                   and ((b[0], b[1]) != a[:2] or (b[2].priority, -b[3]) > (a[2].priority, -a[3])) for b in found)

    kept = [f for f in found if f[2].always or not covered(f)]
    phrases = [f for f in found if f[2].always]
    starts = [f[0] for f in phrases]
    join = lambda fs: ",".join(sorted({f[2].label for f in fs}))
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), join(phrases), join(kept),
            max((f[2].weight for f in kept), default=0.0))


def example(pattern, rng):
    """A text that a pattern of words, options and alternatives matches."""
    inner = re.compile(r"\(\?:([^()]*)\)(\?|\{1,\d+\})?|\[(\w)\w\]")
    while m := inner.search(pattern):
        choice = m[3] or ("" if m[2] == "?" and rng.random() < 0.5 else rng.choice(m[1].split("|")))
        pattern = pattern[:m.start()] + choice + pattern[m.end():]
    pattern = re.sub(r"\\d[*+]?", "3", re.sub(r"\\w\+?", "name", pattern)).replace("*", "")
    return re.sub(r"(.)\?", lambda m: rng.choice([m[1], ""]), pattern)


def test_every_rule_needs_its_keyword():
    rng = random.Random(4)
    for rule in RULES:
        for _ in range(20):
            text = example(rule.pattern, rng)
            assert re.fullmatch(rule.pattern, text), (rule, text)
            assert rule.keyword in text.split(), (rule, text)


def test_labels_of_documents(spark, tmp_path):
    rng = random.Random(5)
    texts = [None, "", "...", "MIT License", "mit\tlicense, Apache-License! cc BY cc by", "mit licenses", "smit license",
             "GNU General Public License, version 3; mit ğlicense", "permission " * 3000, "mit license " * 3000,
             "Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "\x01mit\x01license $0 \\1"]
    for rule in RULES:
        other = example(rng.choice(RULES).pattern, rng)
        texts.append(f"Über {example(rule.pattern, rng).title()} {rng.choice(['-', 'and', '.'])} {other}")
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "MIT License", None), (None, "cc-by", None)]
    folder = table_folder(spark, tmp_path, documents=(rows, "doc_id LONG, text STRING, label STRING"))
    found = document_licenses(spark, folder).collect()
    want = [(i, *expected(t)) for i, t, _ in rows if t is None or len(t) < 20_000]
    got = [tuple(r) for r in found if r.n_words < 3000]
    assert sorted(got, key=str) == sorted(want, key=str)
    many = next(r for r in found if r.n_words == 6000)
    assert (many.n_base, many.first_word, many.last_word, many.labels) == (3000, 0, 5998, "mit")


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id LONG, text STRING")).count() == 0
