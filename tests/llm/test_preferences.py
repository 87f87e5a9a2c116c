"""Preference formatting against a plain version."""

from strata.llm.preferences import format_preferences

# Made-up chat turns.
USER, GOOD, BAD = ("user", "Wie geht's? 🙂"), ("assistant", "Gut."), ("assistant", "Nein")
PAIRS = [
    (1, [USER, GOOD], [USER, BAD]), (2, [USER, GOOD, USER, GOOD], [USER, GOOD, USER, BAD, USER]), (3, None, [USER]),
    (4, [USER, GOOD], [USER, GOOD]), (5, [], []), (6, [USER, GOOD], [USER]), (7, [(None, None), BAD], [(None, None)]),
    (8, [("user", "")], [("user", None)]), (1, [USER, GOOD], [USER, BAD]), (9, [GOOD] * 3, [BAD] + [GOOD] * 50),
]
SCHEMA = "pair_id INT, {0} ARRAY<STRUCT<role: STRING, text: STRING>>, {1} ARRAY<STRUCT<role: STRING, text: STRING>>, prompt INT"


def plain(a, b):
    a, b, n = a or [], b or [], 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    render = lambda turns: "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns)
    return render(a[:n]), n, render(a[n:]), [t for r, t in a[n:] if r == "assistant"], render(b[n:]), [
        t for r, t in b[n:] if r == "assistant"]


def test_prompt_completions_and_masks(spark):
    pairs = spark.createDataFrame([(*p, 0) for p in PAIRS], SCHEMA.format("chosen", "rejected"))
    found = format_preferences(pairs)
    assert found.columns[0] == "pair_id" and len(found.columns) == 7
    cut = lambda text, mask: [text[a:b].removesuffix("<|end|>\n") for a, b in mask]
    got = [(r.pair_id, r.prompt, r.n_shared_turns, r.chosen_text, cut(r.chosen_text, r.chosen_mask), r.rejected_text,
            cut(r.rejected_text, r.rejected_mask)) for r in found.collect()]
    assert sorted(got) == sorted((i, *plain(a, b)) for i, a, b in PAIRS)


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA.format("chosen", "rejected"))).count() == 0
