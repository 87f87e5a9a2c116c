"""Find passages of 50 or more words that repeat across documents, with a sparse suffix array.

Of each run of 50 words, only the suffix that begins at its minimiser is kept:
the word sequence in it with the smallest hash.  The choice depends on the
words alone, so equal passages keep the same suffixes, about one for every
twenty words.  A suffix travels as two-byte hashes of the words it begins with,
followed by those before it, backwards.

Sorting puts suffixes that begin alike side by side.  Each one is compared with
the nearest neighbour of another document on either side, and the match is
extended to the right and to the left as far as the words agree.  Neighbours,
not pairs, are compared, so a passage that very many documents share costs each
of them two comparisons.  The sort also splits such a passage over tasks; the
suffixes at the edges of tasks meet in a second, small comparison.

Two documents that share a passage may be kept apart in the sort by others that
share its end only.  So wherever a suffix begins like one of another document,
the runs of words around it are also grouped by hash, and those that the
comparison left out are added.

Words are split at white space after lower-casing A-Z.  NULL, empty and short
texts have no passages; repeated documents are passages from end to end.
Repeats inside one document alone don't count.  Documents without an id take no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.words import WHITE_SPACE, in_slices, mix, sequence_hash, split_words
from strata.session import ensure_checkpoint_dir
from strata.sources.tables import read_table

_SEED = 8
_ODD = 0x9E3779B97F4A7C15
_MATCHES = "kind STRING, suffix BINARY, doc_id LONG, at INT, start INT, end INT, other LONG"


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` values, the index of its smallest, the first one if several are."""
    size = len(hashes) - window + 1
    if size <= 0:
        return np.zeros(0, np.int64)
    # The high bits of the value and then the index: the minimum of these is both.
    best = (hashes & ~np.uint64((1 << 26) - 1)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= window:
        best, span = np.minimum(best[:-span], best[span:]), 2 * span
    best = np.minimum(best[:size], best[window - span:window - span + size])
    return (best & np.uint64((1 << 26) - 1)).astype(np.int64)


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """(``suffix``, ``doc_id``, ``at``): the kept suffixes of every document.

    The last two numbers of a suffix tell which runs of ``length`` words it was
    kept for: how far before it the first one begins, and how many there are.
    """
    before = length - _SEED

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            words = split_words(batch.column("text"), WHITE_SPACE)
            n = len(words.hash)
            starts = np.arange(max(0, n - length + 1))
            whole = words.text[starts] == words.text[starts + length - 1] if n >= length else np.zeros(0, bool)
            at, first, count = np.unique(minimisers(sequence_hash(words.hash, _SEED), before + 1)[whole],
                                         return_index=True, return_counts=True)
            runs = np.c_[at - starts[whole][first], count]
            text = words.text[at]
            # Two-byte hashes from 1 on; 0 stands for what lies outside the text.
            short = np.r_[(words.hash >> np.uint64(48)).clip(1), 0].astype(">u2")
            right, left = at[:, None] + np.arange(length), at[:, None] - 1 - np.arange(before)
            right = np.where(right < words.first[text + 1][:, None], right, n)
            left = np.where(left >= words.first[text][:, None], left, n)
            data = np.concatenate([short[right], short[left], runs], axis=1).astype(">u2")
            yield pa.RecordBatch.from_arrays([
                pa.array(list(map(bytes, data)), pa.binary()), batch.column("doc_id").take(pa.array(text)),
                pa.array((at - words.first[text]).astype(np.int32))], ["suffix", "doc_id", "at"])

    return docs.mapInArrow(keep, "suffix BINARY, doc_id LONG, at INT")


def _agree(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words of each row agree from the first on, up to the end of a text."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def compare_neighbours(suffixes: np.ndarray, docs: np.ndarray, at: np.ndarray, length: int,
                       ) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Matches (row, start, end, other document) of sorted suffixes with the next ones of other documents.

    Also how many words before and after its begin each suffix shares with either of them.
    """
    new = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    run = np.repeat(np.arange(len(new)), np.diff(np.r_[new, len(docs)]))
    found, shared = [], np.zeros((len(docs), 4), ">u2")
    for side, other in enumerate((new[run] - 1, np.r_[new[1:], len(docs)][run])):
        rows = np.flatnonzero((other >= 0) & (other < len(docs)))
        a, b = suffixes[rows], suffixes[other[rows]]
        right, left = _agree(a[:, :length], b[:, :length]), _agree(a[:, length:-2], b[:, length:-2])
        shared[rows, 2 * side], shared[rows, 2 * side + 1] = left, right
        hit = right + left >= length
        rows, right, left = rows[hit], right[hit], left[hit]
        found.append((rows, at[rows] - left, at[rows] + right, docs[other[rows]]))
    return tuple(np.concatenate(x) for x in zip(*found)), shared


def _neighbour_matches(ordered: DataFrame, length: int) -> DataFrame:
    """Matches between neighbours of one task, and the suffixes at its edges, which lack a neighbour here.

    Suffixes that begin like one of another document come as ``alike``, with the words shared at the end.
    """
    width = 2 * length - _SEED + 2

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two runs of suffixes of one document are carried over to the next batch.
        held, first = None, True
        for batch in (*batches, None):
            table = [x for x in (held, batch) if x is not None and x.num_rows]
            if not table:
                continue
            table = pa.Table.from_batches(table).combine_chunks()
            data = np.frombuffer(b"".join(table["suffix"].to_pylist()), ">u2").reshape(-1, width)
            docs, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
            (rows, start, end, other), shared = compare_neighbours(data, docs, at, length)
            none = pa.nulls(len(rows))
            yield _match_rows("match", none, docs[rows], at[rows], start, end, other)
            alike = np.flatnonzero((shared[:, 1::2] >= _SEED).any(axis=1))
            none = np.zeros(len(alike), np.int64)
            both = np.concatenate([data[alike], shared[alike]], axis=1).astype(">u2")
            yield _match_rows("alike", pa.array(list(map(bytes, both)), pa.binary()), docs[alike], at[alike],
                              none, none, none)
            new = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
            edges = []
            if first:
                edges.append(table.slice(0, int(new[2]) if len(new) > 2 else len(docs)))
            last = table.slice(int(new[-2]) if len(new) > 1 else 0)
            if batch is None:
                edges.append(last)
            for edge in edges:
                none = np.zeros(edge.num_rows, np.int64)
                yield _match_rows("edge", edge["suffix"].combine_chunks(), edge["doc_id"].to_numpy(),
                                  edge["at"].to_numpy(), none, none, none)
            held, first = last.combine_chunks().to_batches()[0], False

    return ordered.mapInArrow(compare, _MATCHES)


def _match_rows(kind: str, suffix, doc, at, start, end, other) -> pa.RecordBatch:
    i32 = lambda x: pa.array(np.asarray(x).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array([kind] * len(doc), pa.string()), suffix.cast(pa.binary()), pa.array(doc, pa.int64()), i32(at),
        i32(start), i32(end), pa.array(other, pa.int64())], ["kind", "suffix", "doc_id", "at", "start", "end", "other"])


def _runs_alike(alike: DataFrame, length: int) -> DataFrame:
    """(``run``, ``doc_id``, ``start``, ``missed``): hashes of the runs of words that suffixes were kept for.

    ``missed`` are those that no match with a neighbour covers.
    """
    before = length - _SEED
    span = before + length
    powers = np.cumprod(np.r_[np.uint64(1), np.full(span, _ODD, np.uint64)])
    back = np.cumprod(np.r_[np.uint64(1), np.full(before, pow(_ODD, -1, 1 << 64), np.uint64)])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 4096):
                batch = whole.slice(i, 4096)
                data = np.frombuffer(b"".join(batch.column("suffix").to_pylist()), ">u2").reshape(batch.num_rows, -1)
                words = np.concatenate([data[:, length:span][:, ::-1], data[:, :length]], axis=1).astype(np.uint64)
                sums = np.zeros((len(words), span + 1), np.uint64)
                np.cumsum(mix(words) * powers[:span], axis=1, out=sums[:, 1:])
                first, count, *shared = data[:, span:].astype(np.int64).T
                row = np.repeat(np.arange(len(data)), count)
                lead = first[row] - (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
                begin = before - lead
                run = mix((sums[row, begin + length] - sums[row, begin]) * back[begin])
                covered = np.zeros(len(row), bool)
                for left, right in (shared[:2], shared[2:]):
                    covered |= (lead <= left[row]) & (length - lead <= right[row])
                yield pa.RecordBatch.from_arrays([
                    pa.array(run.view(np.int64)), batch.column("doc_id").take(pa.array(row)),
                    pa.array((batch.column("at").to_numpy()[row] - lead).astype(np.int32)), pa.array(~covered)],
                    ["run", "doc_id", "start", "missed"])

    return alike.select("suffix", "doc_id", "at").mapInArrow(cut, "run LONG, doc_id LONG, start INT, missed BOOLEAN")


def repeated_passages(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The longest runs of words of each document that lie in passages shared with others.

    ``start`` and ``end`` count words from 0, end exclusive; ``other_doc_id``
    is a document that has a part of ``length`` or more words of it, too.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id IS NOT NULL")
    order = ["suffix", "doc_id", "at"]
    ordered = _suffixes(docs, length).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    found = _neighbour_matches(ordered, length).checkpoint()
    # A few suffixes for each task.
    edges = found.filter("kind = 'edge'").select(*order).distinct().coalesce(1).sortWithinPartitions(*order)
    found = found.union(_neighbour_matches(edges, length).checkpoint())
    runs = _runs_alike(found.filter("kind = 'alike'"), length)
    held = (runs.groupBy("run").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
                                    F.max("missed").alias("any")).filter("any AND least < most").drop("any"))
    other = F.when(F.col("doc_id") == F.col("least"), F.col("most")).otherwise(F.col("least"))
    left_out = (runs.filter("missed").join(held, "run")
                .select("doc_id", "start", (F.col("start") + length).alias("end"), other.alias("other")))
    matches = found.filter("kind = 'match'").select("doc_id", "start", "end", "other").union(left_out)

    # Matches that touch or overlap are one run, from the first start to the last end.
    of_doc = Window.partitionBy("doc_id").orderBy("start", "end", "other")
    reached = F.max("end").over(of_doc.rowsBetween(Window.unboundedPreceding, -1))
    runs = (matches.groupBy("doc_id", "start", "end").agg(F.min("other").alias("other"))
            .withColumn("_new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_new").over(of_doc)))
    return (runs.groupBy("doc_id", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                               F.min("other").alias("other_doc_id"))
            .select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "other_doc_id"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that documents share."""
    return repeated_passages(read_table(spark, folder, "documents"))
