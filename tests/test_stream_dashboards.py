from strata.plans import ratings
from strata.streaming import jobs


def _same(a, b):
    cols = b.columns
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(map(tuple, a.select(*cols).collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_windowed_counts_stream_equals_batch(spark, folder, tmp_path):
    live = jobs.windowed_counts_stream(spark, folder, root=str(tmp_path / "w"))
    assert _same(live, ratings.ratings_windowed_counts(spark, folder))


def test_top_raters_stream_equals_batch(spark, folder, tmp_path):
    live = jobs.top_raters_stream(spark, folder, root=str(tmp_path / "t"))
    assert _same(live, ratings.top_raters(spark, folder))
