"""Find benchmark passages in training documents with Wu-Manber search over words.

Every run of ``window`` words of a benchmark item is a test string; an item
with fewer words is one test string itself.  A shift table says for each pair
of neighbouring words how far the search may jump ahead, so most words of a
clean document are never looked at.  Where the shift is zero, the hash of the
last words selects a bucket of test strings, and comparing the words themselves
confirms the occurrence.

Documents stream through Python workers in Arrow batches and are never
shuffled.  Test strings are shared with the workers in blocks of at most
``block_size``, however large the benchmark is; each block takes one more pass
over the batch.

Words are runs of ASCII letters, digits and non-ASCII characters after
lower-casing A-Z.  NULL and empty texts have no words and are clean; empty
tables give empty results; repeated documents are judged one by one.  Passages
of items without an id count as hits, but name no item.  Columns
of the input that are named like a result column are replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import PUNCTUATION, Words, in_slices, mix, sequence_hash, split_words
from strata.sources.tables import read_table

_SEGMENT = 512
_RESULTS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                         T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def search_strings(items: DataFrame, window: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Every distinct (``words``, ``n``, ``item``) that the search looks for; ``item`` is NULL for items without an id."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            words, names = split_words(batch.column("text"), PUNCTUATION), batch.column("item").to_pylist()
            found = set()
            for i, n in enumerate(words.counts.tolist()):
                a, size = int(words.first[i]), min(n, window)
                found.update((words.join(j, j + size), size, names[i]) for j in range(a, a + n - size + 1) if n)
            yield pa.RecordBatch.from_pylist([dict(zip(("words", "n", "item"), x)) for x in found],
                                             pa.schema({"words": pa.binary(), "n": pa.int32(), "item": pa.string()}))

    return (items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
            .mapInArrow(cut, "words BINARY, n INT, item STRING").distinct())


@dataclass
class _Length:
    """The tables for all test strings of one length."""

    n: int
    shift: np.ndarray
    suffix: np.ndarray
    whole: np.ndarray
    texts: list[bytes]
    items: list[list[str]]

    @classmethod
    def build(cls, texts: list[bytes], items: list[list[str]], n: int) -> _Length:
        words = split_words(pa.array(texts, pa.binary()).cast(pa.string()), PUNCTUATION)
        h = words.hash.reshape(-1, n)
        bits = max(12, int(4 * h.size).bit_length())
        shift = np.full(1 << bits, n - min(n, 2) + 1, np.int64)
        for end in range(min(n, 2) - 1, n):
            np.minimum.at(shift, _block(h, end, n) >> np.uint64(64 - bits), n - 1 - end)
        whole = np.concatenate([sequence_hash(row, n) for row in h])
        order = np.argsort(whole, kind="stable")
        return cls(n, shift, np.unique(_block(h, n - 1, n)), whole[order],
                   [texts[i] for i in order], [items[i] for i in order])

    def search(self, words: Words) -> Iterator[tuple[int, list[str]]]:
        """(first word, items) of each occurrence."""
        begins = np.concatenate([np.arange(a + self.n - 1, b, _SEGMENT) for a, b in
                                 zip(words.first[:-1], words.first[1:])] or [np.zeros(0, np.int64)]).astype(np.int64)
        if not len(begins):
            return
        texts = words.text[begins]
        stop = np.minimum(begins + _SEGMENT, words.first[texts + 1])
        row, bits, found = words.hash[None, :], np.uint64(65 - len(self.shift).bit_length()), []
        at = begins
        while len(at):
            jump = self.shift[_block(row, at, self.n)[0] >> bits]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        ends = np.concatenate(found)
        suffixes = _block(row, ends, self.n)[0]
        near = np.searchsorted(self.suffix, suffixes).clip(max=len(self.suffix) - 1)
        for start in (ends[self.suffix[near] == suffixes] - self.n + 1).tolist():
            value = sequence_hash(words.hash[start:start + self.n], self.n)[0]
            i = int(np.searchsorted(self.whole, value))
            if i < len(self.whole) and self.whole[i] == value and words.join(start, start + self.n) == self.texts[i]:
                yield start, self.items[i]


def _block(hashes: np.ndarray, end, n: int) -> np.ndarray:
    """Hash of the two words (one, in a test string of one) that end at ``end``."""
    last = hashes[:, end]
    return mix(last + hashes[:, end - 1] * np.uint64(3)) if n > 1 else mix(last)


def _search_batch(batch: pa.RecordBatch, text: str, tables: list[_Length]) -> list[tuple]:
    words = split_words(batch.column(text), PUNCTUATION)
    hits, items = {}, {}
    for table in tables:
        for start, names in table.search(words):
            i = int(words.text[start])
            a = start - int(words.first[i])
            hits.setdefault(i, []).append((a, a + table.n))
            items.setdefault(i, set()).update(names)
    return [(n, hits.get(i, []), items.get(i, ())) for i, n in enumerate(words.counts.tolist())]


def _merge(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [{"start": a, "end": b} for a, b in out]


def find_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", keep_text: bool = True,
                        window: int = 10, block_size: int = 500_000) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    ``n_words``; ``hit_spans``, the disjoint runs of words that lie in an
    occurrence; ``items``, the ids (as text) of the items that occur.  The
    document's own columns stay, ``text`` only if ``keep_text``.
    """
    spark = docs.sparkSession
    strings = (search_strings(items, window).groupBy("words", "n").agg(F.collect_set("item").alias("items")))
    blocks = max(1, -(-strings.count() // block_size))
    shared = []
    for b in range(blocks):
        rows = strings.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == b).collect()
        tables = []
        for n in sorted({r.n for r in rows}):
            own = [r for r in rows if r.n == n]
            tables.append(_Length.build([bytes(r.words) for r in own], [sorted(r["items"]) for r in own], n))
        shared.append(spark.sparkContext.broadcast(tables))

    kept = [f for f in docs.schema.fields if f.name not in _RESULTS.names]
    out = T.StructType([f for f in kept if keep_text or f.name != text] + _RESULTS.fields)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text):
            found = [_search_batch(batch, text, block.value) for block in shared]
            results = [{"n_words": parts[0][0], "hit_spans": _merge([x for p in parts for x in p[1]]),
                        "items": sorted({x for p in parts for x in p[2]})} for parts in zip(*found)]
            added = pa.RecordBatch.from_pylist(results, pa.schema({
                "n_words": pa.int64(), "items": pa.list_(pa.string()),
                "hit_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))}))
            yield pa.RecordBatch.from_arrays([(added if x in _RESULTS.names else batch).column(x) for x in out.names],
                                             names=out.names)

    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(search, out)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items found in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"), keep_text=False)
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, in their own columns, that hold no benchmark passage."""
    found = find_benchmark_text(docs, items)
    return found.filter(F.size("hit_spans") == 0).select(*[f"`{c}`" for c in docs.columns])
