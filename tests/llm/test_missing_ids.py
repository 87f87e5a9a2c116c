"""Rows with repeated or missing ids are neither lost nor multiplied."""

import random

from strata.llm.hilbert_shards import write_shards
from strata.llm.mixing import repeat_by_mix
from strata.llm.personal_data import sanitise

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, size INT"


def documents(spark):
    rng = random.Random(1)
    text = lambda i: f"mail me{i}@example.org " + " ".join(f"w{rng.randrange(900)}" for _ in range(80))
    ids = [None, None, 1, 1, 2, 3, None, 4]
    return spark.createDataFrame([(d, text(i), "en", "s", 0) for i, d in enumerate(ids)] + [(None, None, None, None, 0)], DOCS)


def test_writers_keep_every_row(spark, tmp_path):
    docs = documents(spark)
    write_shards(docs, f"{tmp_path}/shards", 3)
    back = spark.read.parquet(f"{tmp_path}/shards").select(docs.columns)
    assert back.exceptAll(docs).count() == 0 == docs.exceptAll(back).count()
    assert sanitise(docs).count() == docs.count()
    assert sanitise(docs).filter("sanitised LIKE '%@%'").count() == 0


def test_mix_takes_documents_without_an_id(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(1, 1)], "doc_id LONG, quality INT")
    mixed = repeat_by_mix(docs, labels)
    # One source is taken one and a half times, so every text occurs once or twice.
    counts = [r["count"] for r in mixed.groupBy("text").count().collect()]
    assert len(counts) == 8 and set(counts) <= {1, 2}
