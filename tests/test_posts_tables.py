import pytest

from strata.functions.html import text_of
from strata.plans import posts
from tests.conftest import duck_rows


def test_text_of_handles_scripts_entities_blocks():
    # Made-up markup for the test.
    html = "<p>Fish &amp; chips</p><script>var x = '<p>';</script><div>a&nbsp;b<b>c</b></div><style>p{}</style>"
    assert text_of(html) == "Fish & chips a bc"
    assert text_of(None) is None


def test_tag_strip_and_word_count(spark, folder):
    rows = {r.id: r for r in posts.posts_etl(spark, folder).collect()}
    import re
    _, raw = duck_rows(folder, posts._LATEST_SQL.replace("SELECT *", "SELECT id, content"))
    for pid, content in raw:
        want = None if content is None else re.sub(r"<.*?>", "", content)
        assert rows[pid].content_text == want
        assert rows[pid].word_count == (len(want.split()) if want else 0)


def test_match_rows_and_comments(spark, folder):
    out = posts.match_results(spark, folder).collect()
    for r in out:
        assert r.row_no >= 1
    comments = posts.comments_flat(spark, folder).collect()
    assert all(c.text is not None and c.text == c.text.strip() for c in comments)
    enc = posts.content_encryption(spark, folder).collect()
    assert all(r.round_trip_ok for r in enc)
