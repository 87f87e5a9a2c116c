"""The Hilbert curve's own properties, and exact shards."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from strata.llm.hilbert_shards import document_shards, hilbert_index, write_shards
from tests.llm.conftest import table_folder

SCHEMA = "doc_id LONG, text STRING, source STRING, lang STRING, shard STRING"


@pytest.mark.parametrize("dims,bits", [(2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_point_in_single_steps(dims, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
    place = hilbert_index(points, bits)
    assert sorted(place) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("n", [0, 5, 24, 211])
def test_shards_are_equal_and_gapless(spark, tmp_path, n):
    texts = [None, "", "é" * 9, "same", "same", "x" * 5000]
    rows = [(i * 7, texts[i % 6], None if i % 5 == 0 else f"s{i % 2}", [None, "en", "fr"][i % 3], "x") for i in range(n)]
    folder = table_folder(spark, tmp_path, documents=(rows, SCHEMA))
    found, slots = document_shards(spark, folder).collect(), defaultdict(list)
    text = {d: (t or "").encode() for d, t, *_ in rows}
    for r in found:
        slots[r.shard].append(r.slot)
        assert (r.size, r.text_crc32) == (len(text[r.doc_id]) + 8, zlib.crc32(text[r.doc_id]))
        assert r.law == "rows" and r.grown_shard is None and 0 <= r.shard < 24
    assert sorted(r.doc_id for r in found) == sorted(text)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[s]) for s in range(24)]
    assert max(counts) - min(counts) <= 1


def test_written_shards_prune_by_each_dimension(spark, tmp_path):
    rows = [(i, "word " * (i % 97), f"s{i % 8}", f"l{i % 4}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, lang STRING")
    write_shards(docs, f"{tmp_path}/shards", 16)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert written.count() == len(rows)
    for column in ("source", "lang"):
        assert written.groupBy("shard").agg({column: "min"}).select(f"min({column})").distinct().count() > 1
        spread = written.select("shard", column).distinct().count() / written.select(column).distinct().count()
        assert spread < 12
