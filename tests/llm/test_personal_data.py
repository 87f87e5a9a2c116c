"""Personal data against Python's own regular expressions, and terms that reveal an address."""

import hashlib
import math
import random
import re

import pytest

from strata.llm.personal_data import document_personal_data, revealing_terms, sanitise
from tests.llm.conftest import table_folder

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain(text):
    out = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                out.append((m.start(), i, m.end(), kind))
    return sorted(out)


def made_up_texts():
    """Random strings from pieces of addresses and numbers; nothing in them is real."""
    rng = random.Random(5)
    pieces = ["a@b.co", "x_y@", "@", ".", "..", "-", " ", " ", "é🙂", "+", "+49 (30) ", "1", "255", "256", "0012", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "10.0.0.1", "1.2.3.4.5.6.7.8", "word", "a@b-c.d_e@f.gh", "5500000000000004", "(", ")"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(400)]
    return texts + [None, "", "a" * 60_000, "1" * 60_000, "1 " * 30_000, "+" + "1(" * 20_000, "a@" * 20_000, "a@b.co " * 300]


def test_base_spans_equal_those_of_plain_patterns(spark, tmp_path):
    rows = list(enumerate(made_up_texts()))
    folder = table_folder(spark, tmp_path, documents=(rows, "doc_id LONG, text STRING"))
    found = {r.doc_id: r for r in document_personal_data(spark, folder).collect()}
    assert len(found) == len(rows)
    for doc, text in rows:
        if text and len(text) == 60_000 and text[0] in "a1" and text[1] != " ":
            want = []  # Python's search takes too long here; there is no match.
        else:
            want = plain(text)
        listed = ",".join(f"{k}:{a}:{b}" for a, _, b, k in want)
        r = found[doc]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text and text[:200]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == x[3] for x in want) for k in PATTERNS]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_terms_that_reveal_an_address_go(spark):
    # Made up: one person's nickname stands next to the same address, and once alone.
    rows = [(i, f"today {i} Zorblax wrote from z@example.com about the weather{i % 7}", "x") for i in range(5)]
    rows += [(10, "ask ZORBLAX the weather", "x"), (11, None, "x")]
    rows += [(i, f"the weather today is fine in place{i} about noon, wrote a friend from there", "x") for i in range(20, 400)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, sanitised STRING")
    clean = {r.doc_id: r.sanitised for r in sanitise(docs, remove_at=0.94).collect()}
    assert clean[0] == "today 0  wrote from [email] about the weather0"
    assert clean[10] == "ask  the weather" and clean[11] == ""
    assert all(clean[d] == text for d, text, _ in rows if d >= 20)


def test_terms_far_from_the_address_go(spark):
    # Made up: a nickname opens the texts that the address closes.
    filler = "the weather today is fine and a friend wrote about noon from there " * 4
    rows = [(i, f"Zorblax {i} {filler}z@example.com") for i in range(5)] + [(i, f"{filler}{i}") for i in range(20, 200)]
    rows += [(5, rows[0][1])]
    clean = {r.doc_id: r.sanitised for r in sanitise(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()}
    assert clean[0] == clean[5] == f" 0 {filler}[email]" and clean[20] == rows[5][1]


def test_a_text_may_hold_very_many_addresses(spark):
    # Made up: more addresses than any list in a real text.
    text = " ".join(f"a{i}@b.co" for i in range(100_000))
    out = sanitise(spark.createDataFrame([(1, text), (2, "none")], "doc_id LONG, text STRING")).collect()
    assert {r.doc_id: r.sanitised for r in out} == {1: " ".join(["[email]"] * 100_000), 2: "none"}


def test_disclosure_equals_a_count_over_all_pairs(spark):
    # Made up: short texts with a few words and addresses, some of them copies.
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["anna", "bert", "carl", "dora", "emil", "frida"], k=3)
                      + rng.choices(["a@b.co", "c@d.co", "e@f.co", ""], [1, 1, 1, 9], k=2)) for _ in range(150)]
    rows = [(hash(t), t, sorted(set(re.findall(r"\S+@\S+", t)))) for t in texts]
    frame = spark.createDataFrame(rows, "text_id LONG, text STRING, entities ARRAY<STRING>")
    found = {r.term: r.disclosure for r in revealing_terms(frame, frame, 2, -9.0).collect()}
    split = [(set(re.findall("[a-z]{3,}", t)), set(re.findall(r"\S+@\S+", t))) for t in set(texts)]
    want, n = {}, len(split)
    for entity in ("a@b.co", "c@d.co", "e@f.co"):
        n_e = sum(entity in e for _, e in split)
        for term in set().union(*[w for w, _ in split]):
            n_t, n_et = sum(term in w for w, _ in split), sum(term in w and entity in e for w, e in split)
            if n_et >= 2 and n_e >= 2:
                want[term] = max(want.get(term, -9), math.log(n_et * n / n_e / n_t) / math.log(n / n_e))
    assert found == pytest.approx(want) and len(want) >= 6


def test_empty_table(spark, tmp_path):
    folder = table_folder(spark, tmp_path, documents=([], "doc_id LONG, text STRING"))
    assert document_personal_data(spark, folder).count() == 0
