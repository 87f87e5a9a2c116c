"""Find passages that repeat themselves: the same words over and over within one text.

A run is a longest stretch of words with a period ``p``, words ``p`` apart being
the same, that is at least two periods long.  Every run holds a Lyndon root: one
of its periods that is smaller than all its own suffixes, by the order of words
or by the reverse order, and no longer such word begins at the same place.  So
the places to look at are known from the order of the suffixes: each word and
the next smaller, or next greater, suffix after it.  From there the run is as
long as the two places agree to the right and to the left, which the suffix trees of
the text and of its reversal tell in constant time.

A run of 12 or more words holds six words in a row twice, and so does every part
of it.  Only stretches made of such words enter a tree, together with others
from the same batch, each closed by a word of its own.

Words are split at white space and compare exactly, by 64-bit hashes.  NULL and empty texts have no
runs and collapse to an empty text; repeated rows give equal results, an empty
table none; columns other than id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.suffix_tree import CommonPrefixes
from strata.llm.words import WHITE_SPACE, hash_spans, in_slices, mix, sequence_hash, text_bytes, word_spans

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
#: Words in one pair of trees, unless a single stretch is longer.
_TREE_WORDS = 50_000


def next_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, the index of the next one smaller than it, or the number of values."""
    out, open_ = [len(values)] * len(values), []
    values = values.tolist()
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            out[open_.pop()] = i
        open_.append(i)
    return np.array(out, np.int64)


def runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs in a sequence of numbers from 1 on, by start and then period."""
    size = len(words)
    if size < 2:
        return (np.zeros(0, np.int64),) * 3
    forward, backward = CommonPrefixes(words), CommonPrefixes(words[::-1])
    rank = forward.rank[:size]
    smaller, greater = next_smaller(rank), next_smaller(-rank)
    # Runs up to the end have a root by the order in which the end comes first.
    inner = np.flatnonzero(greater < size)
    root, then = np.r_[np.arange(size), inner], np.r_[smaller, greater[inner]]
    period = then - root
    # The place after the last word agrees with nothing.
    end = then + forward(root, then)
    start = root - backward(size - root, size - then)
    whole = end - start >= 2 * period
    found = np.unique(np.stack([start[whole], period[whole], end[whole]]), axis=1)
    return found[0], found[2], found[1]


def _stretches(hashes: np.ndarray, text: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of words begin and end that lie in sequences of ``seed`` words their text has twice."""
    starts = np.arange(max(0, len(hashes) - seed + 1))
    starts = starts[text[starts] == text[starts + seed - 1]]
    sequence = sequence_hash(hashes, seed)[starts] ^ mix(text[starts].astype(np.uint64))
    order = np.argsort(sequence)
    same = np.flatnonzero(sequence[order[1:]] == sequence[order[:-1]])
    twice = np.zeros(len(hashes) + 1, np.int64)
    at = np.unique(starts[np.concatenate([order[same], order[same + 1]])])
    np.add.at(twice, at, 1)
    np.add.at(twice, at + seed, -1)
    edges = np.searchsorted(text, np.arange(text[-1] + 2)) if len(text) else np.zeros(1, np.int64)
    return word_spans(np.cumsum(twice)[:-1] > 0, edges)


def batch_runs(hashes: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """(start, end, period) rows of the runs of ``length`` or more words, for words of many texts in a row."""
    start, end = _stretches(hashes, text, max(1, length // 2))
    long = end - start >= length
    start, end = start[long], end[long]
    found = [np.zeros((0, 3), np.int64)]
    group = np.cumsum(end - start) // _TREE_WORDS
    for g in np.unique(group):
        a, b = start[group == g], end[group == g]
        # Each stretch is followed by a number that no other place has.
        sizes = b - a + 1
        first = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(a - first, sizes)
        last = first + sizes - 1
        numbers = np.unique(hashes[np.minimum(places, len(hashes) - 1)], return_inverse=True)[1] + 1
        numbers[last] = numbers.max() + 1 + np.arange(len(last))
        begin, stop, period = runs(numbers)
        keep = stop - begin >= np.maximum(length, 2 * period)
        begin, stop, period = begin[keep], stop[keep], period[keep]
        found.append(np.stack([places[begin], places[begin] + stop - begin, period], axis=1))
    return np.concatenate(found)


def periodic_runs(docs: DataFrame, length: int = 12, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``runs``, ``collapsed``): each text's runs of ``length`` or more words, and the text without them.

    ``start`` and ``length`` count words.  Of each run, ``collapsed`` keeps the
    first period, and one space between words.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            start, end = word_spans(~WHITE_SPACE[data], offsets)
            first = np.searchsorted(start, offsets)
            of_text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            found = batch_runs(hash_spans(data, start, end), of_text, length)
            found = found[np.lexsort((found[:, 2], found[:, 0]))]
            again = np.zeros(len(start) + 1, np.int64)
            np.add.at(again, found[:, 0] + found[:, 2], 1)
            np.add.at(again, found[:, 1], -1)
            kept = np.cumsum(again)[:-1] == 0
            raw, collapsed = data.tobytes(), []
            cuts = np.searchsorted(found[:, 0], first)
            for i in range(batch.num_rows):
                words = raw[offsets[i]:offsets[i + 1]].split()
                if cuts[i] < cuts[i + 1]:
                    words = compress(words, kept[first[i]:first[i + 1]])
                collapsed.append(b" ".join(words))
            own = found[:, 0] - first[np.searchsorted(first, found[:, 0], "right") - 1]
            items = pa.StructArray.from_arrays(
                [pa.array(own), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])],
                ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), items),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {kind}, runs {RUNS}, collapsed STRING")


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the longest one, and digests of all runs and of the text without them.

    Of several longest runs it is the first, and the one with the shortest period.
    """
    found = periodic_runs(docs)
    order = F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period")))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return (found.withColumn("longest", F.array_min(order))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.size")).alias("length"), F.col("longest.period").alias("period"),
                    F.expr("-1000 * longest.size div longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
