"""The corpus pipeline on a few documents with one planted case for each stage."""

import random

import corpus_pipeline
from tests.llm.conftest import table_folder


def test_stages_keep_clean_documents_and_drop_planted_ones(spark, tmp_path):
    rng = random.Random(1)
    syllables = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "ung", "eit", "er"]}
    text = lambda lang, n=120: " ".join("".join(rng.choices(syllables[lang], k=4)) for _ in range(n))
    rows = [(i, text(lang := ["xa", "xb"][i % 2]), lang, f"s{i % 3}", 0) for i in range(90)]
    item = text("xa", 40)
    rows += [(100, rows[0][1] + " more", "xa", "s0", 0), (101, None, None, None, 0), (102, "12 34", None, "s1", 0),
             (103, text("xb") + " " + item, "xb", "s2", 0)]
    folder = table_folder(
        spark, tmp_path, documents=(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"),
        benchmark=([(1, item)], "item_id LONG, text STRING"), labels=([(0, 1, 0)], "doc_id LONG, quality INT, toxic INT"))
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["language"] == {*range(90), 100, 103}
    assert kept["near_copies"] == {*range(90), 103}
    assert kept["benchmark_text"] == {*range(90)}
    result = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in result} == kept["source_mix"] and len(result) > 100
