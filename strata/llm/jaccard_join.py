"""Near duplicates: documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

PartEnum signatures make this exact.  Two sets of sizes a and b that are
similar enough differ in at most k = (1 - s) / (1 + s) * (a + b) shingles.  The
shingle domain is dealt into groups of three partitions, for each band of set
sizes into its own number.  Every subset of two partitions of a group gives one
signature, a hash of what the set has there.  A difference spoils two of the
three signatures of its group, and a second one the third at most, so similar
sets share those of all other subsets.  For short texts each shingle is a
signature, and (a + b - k) / 2 of them are shared.

1. Equal sets are one from here on.
2. Sets that share one of a few signatures with a smaller one are compared with
   it; this joins most groups of near copies at the cost of one comparison each.
3. All signatures are matched, but only between documents not joined so far.
   Each document's signatures are ordered from rare to frequent.  Two similar
   documents have all they share from the first common one on, so both must
   have enough left there; passages that many documents share drop out here.
4. Copies that were edited much are similar to some of their group only.  They are
   compared with a few others at a time until hardly any join.  All pairs that are left with
   a signature in common, and enough others after it, are then compared word for word.

A document's words are split at white space after lower-casing A-Z; shorter
texts than a shingle are one shingle, and NULL and empty ones have none and are
similar to nothing.  Rows are told apart by a hash of id and text, so repeated and NULL ids
do no harm; repeated documents are equal sets.  No link is left out unless the shingles
of a longer text fill far fewer subsets than expected, which has a probability below one in a
billion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.words import WHITE_SPACE, in_slices, mix, sequence_hash, split_words
from strata.session import ensure_checkpoint_dir
from strata.sources.tables import read_table

_BITS = np.uint64(48)
_VALUE = np.uint64((1 << 48) - 1)
_FEW = 8
#: Short texts have fewer shingles than two to the power after this one.
_SHORT = 8
#: Bytes of text at a time; their shingles and signatures take almost twenty times as much memory.
_SLICE = 1 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of each text in ascending order, and where each text's begin."""
    words = split_words(texts, WHITE_SPACE)
    counts, at = words.counts, np.arange(max(0, len(words.hash) - size + 1))
    whole = words.text[at] == words.text[at + size - 1] if len(at) else np.zeros(0, bool)
    text, value = [words.text[at[whole]]], [sequence_hash(words.hash, size)[whole]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        of = words.hash[words.first[short][:, None] + np.arange(n)]
        text.append(short)
        value.append(sequence_hash(of.T, n)[0] if len(short) else np.zeros(0, np.uint64))
    keys = np.concatenate(text).astype(np.uint64) << _BITS | np.concatenate(value) >> np.uint64(16)
    keys.sort()
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return keys & _VALUE, np.searchsorted(keys >> _BITS, np.arange(len(texts) + 1))


def bands(sizes: np.ndarray, similarity: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For sets of these sizes: (which sets, band, partitions) for each kind of band.

    Short texts are one band, with 0 for a partition of each shingle.  Further
    bands go from one power of two to the next; a second kind covers the pairs
    of sets with a power of two between them.
    """
    power = np.maximum(np.frexp(np.maximum(sizes, 1))[1] - 1, _SHORT).astype(np.int64)
    filled, low = np.flatnonzero(sizes > 0), 1 << power
    out = [(filled, 2 * power[filled], np.where(power > _SHORT, low, 0)[filled])]
    for step, near in ((0, (power > _SHORT) & (sizes * similarity <= low)), (1, sizes >= 2 * low * similarity)):
        rows = np.flatnonzero(near)
        out.append((rows, 2 * (power[rows] + step) + 1, np.ceil(similarity * (low[rows] << step)).astype(np.int64)))
    return out


def signatures(values: np.ndarray, first: np.ndarray, rows: np.ndarray, band: np.ndarray,
               parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each subset of two partitions in which a set has any shingles, and how many each of ``rows`` has."""
    sizes = np.diff(first)[rows]
    before = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    if not total:
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    own = values[np.arange(total) + np.repeat(first[:-1][rows] - before, sizes)]
    short, parts = np.repeat(parts == 0, sizes), np.repeat((parts + 2) // 3 * 3, sizes).astype(np.uint64)
    # A shingle of a short text is a group by itself, in its second partition.
    part = np.where(short, own * np.uint64(3) + np.uint64(1), (own >> np.uint64(16)) * parts >> np.uint64(32))
    group = part // np.uint64(3)
    new = np.r_[True, group[1:] != group[:-1]]
    new[before] = True
    start = np.flatnonzero(new)
    count = np.diff(np.searchsorted(start, np.r_[before, total]))
    place = mix(part[start] - part[start] % np.uint64(3) + (np.repeat(band, count).astype(np.uint64) << _BITS))
    content, found, filled = mix(own), np.zeros((len(start), 3), np.uint64), np.zeros((len(start), 3), bool)
    for left_out in range(3 if not short.all() else 1):
        inside = part % np.uint64(3) != left_out
        found[:, left_out] = mix(np.add.reduceat(content * inside, start) + place + np.uint64(left_out))
        filled[:, left_out] = np.logical_or.reduceat(inside, start) & ((left_out == 0) | ~short[start])
    return found[filled], np.add.reduceat(filled.sum(axis=1), np.cumsum(count) - count) if len(rows) else count


def _summaries(docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Per document: size and two digests of its set, and the lowest signatures of each band."""
    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", _SLICE):
            values, first = shingle_sets(batch.column("text"), shingle)
            sizes = np.diff(first)
            digests = []
            for salt in (1, 2):
                sums = np.r_[np.uint64(0), np.cumsum(mix(values + np.uint64(salt << 50)))]
                digests.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
            few: list[list[int]] = [[] for _ in sizes]
            for rows, band, parts in bands(sizes, similarity):
                found, count = signatures(values, first, rows, band, parts)
                for row, own in zip(rows.tolist(), np.split(found.view(np.int64), np.cumsum(count)[:-1])):
                    few[row] += (np.partition(own, _FEW)[:_FEW] if len(own) > _FEW else own).tolist()
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_shingles": sizes.astype(np.int64),
                                              "d1": digests[0], "d2": digests[1],
                                              "few": pa.array(few, pa.list_(pa.int64()))})

    return docs.mapInArrow(summarise, "row LONG, doc_id LONG, n_shingles LONG, d1 LONG, d2 LONG, few ARRAY<LONG>")


def _small(ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Rows of one or two keys, marked for a broadcast if they are few enough, so that whole texts needn't move."""
    return F.broadcast(ids) if ids.count() <= most else ids


def similar(pairs: DataFrame, docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole shingle sets are similar enough."""
    share = round(similarity * 100)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(in_slices(batches, "text_a", _SLICE), "text_b", _SLICE):
            (va, fa), (vb, fb) = (shingle_sets(batch.column(c), shingle) for c in ("text_a", "text_b"))
            row = lambda first: np.repeat(np.arange(batch.num_rows, dtype=np.uint64) << _BITS, np.diff(first))
            both = np.intersect1d(va | row(fa), vb | row(fb), assume_unique=True) >> _BITS
            shared = np.bincount(both.astype(np.int64), minlength=batch.num_rows)
            near = 100 * shared >= share * (np.diff(fa) + np.diff(fb) - shared)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(near))

    pairs = pairs.checkpoint()
    needed = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct().checkpoint()
    docs = docs.join(_small(needed), "row", "left_semi")
    text = lambda side: docs.select(F.col("row").alias(side), F.col("text").alias(f"text_{side}"))
    return (pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a LONG, b LONG"))


def _by_place(rows: np.ndarray) -> bytes:
    """The first bytes of all ``rows``, then the second ones and so on, which compresses well."""
    return rows.view(np.uint8).reshape(len(rows), rows.dtype.itemsize).T.tobytes()


def _from_places(data: bytes, dtype: np.dtype) -> np.ndarray:
    """The rows that ``_by_place`` packed."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1).T).view(dtype)[:, 0]


def _shared_signatures(docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Every signature that documents of different ``label`` share, once for each such document.

    The five high bytes of signatures travel as packed arrays, one row for each
    batch of texts and bucket of signatures; Spark sorts the buckets, and one at a time is matched.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owner = np.dtype([("doc", "<i8"), ("label", "<i8"), ("size", "<i4"), ("band", "<i4"), ("filled", "<i4"),
                      ("count", "<i4")])

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", _SLICE):
            values, first = shingle_sets(batch.column("text"), shingle)
            sizes = np.diff(first)
            doc, label = (batch.column(c).to_numpy() for c in ("row", "label"))
            owners, found = [], []
            for rows, band, parts in bands(sizes, similarity):
                own, count = signatures(values, first, rows, band, parts)
                head = np.zeros(len(rows), owner)
                for name, value in (("doc", doc[rows]), ("label", label[rows]), ("size", sizes[rows]), ("band", band),
                                    ("filled", count), ("count", count)):
                    head[name] = value
                # Mostly zero, and so hardly anything after compression.
                head["label"] ^= head["doc"]
                head["filled"] ^= head["size"]
                owners.append(head)
                found.append(own)
            owners, found = np.concatenate(owners), np.concatenate(found)
            of = np.repeat(np.arange(len(owners)), owners["count"])
            bucket = (found >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.uint64), kind="stable")
            filled, heads, high = [], [], []
            for t, rows in enumerate(np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))):
                if len(rows):
                    own, count = np.unique(of[rows], return_counts=True)
                    head = owners[own]
                    head["count"] = count
                    filled.append(t)
                    heads.append(_by_place(head))
                    high.append(found[rows].view(np.uint8).reshape(-1, 8)[:, 3:].tobytes())
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(filled, pa.int32()), "owners": pa.array(heads, pa.binary()),
                                              "signatures": pa.array(high, pa.binary())})

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)))
        for _, parts in groupby(rows, itemgetter(0)):
            _, owners, five = zip(*parts)
            owners = np.concatenate([_from_places(o, owner) for o in owners])
            owners["label"] ^= owners["doc"]
            owners["filled"] ^= owners["size"]
            five = np.frombuffer(b"".join(five), np.uint8).reshape(-1, 5)
            found = np.pad(five, ((0, 0), (3, 0))).view(np.uint64)[:, 0]
            of = np.repeat(np.arange(len(owners)), owners["count"])
            order = np.argsort(found)
            found, of = found[order], of[order]
            start = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            label, size = owners["label"][of], np.diff(np.r_[start, len(found)])
            mixed = np.minimum.reduceat(label, start) != np.maximum.reduceat(label, start)
            keep = np.repeat(mixed, size)
            own = owners[of[keep]]
            yield pa.RecordBatch.from_pydict({
                "signature": found[keep].view(np.int64), "frequency": np.repeat(size, size)[keep],
                **{c: own[c].astype(np.int64) for c in ("doc", "label", "size", "band", "filled")}})

    sent = docs.mapInArrow(send, "bucket INT, owners BINARY, signatures BINARY").repartition(buckets, "bucket")
    return sent.sortWithinPartitions("bucket").mapInArrow(match, "signature LONG, frequency LONG, doc LONG, label LONG, size LONG, band LONG, "
                                  "filled LONG")


def _with_rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` with a key ``row`` made of id and text."""
    return docs.withColumn("row", F.xxhash64(doc_id, text))


def _enough_left(entries: DataFrame, similarity: float) -> DataFrame:
    """``entries`` that may be the first one that two similar documents share, with the signatures ``left`` from there on."""
    share, of_doc = round(similarity * 100), Window.partitionBy("doc", "band")
    differ = F.floor(F.col("size") * (100 - share) / share)
    need = F.when(F.col("band") == 2 * _SHORT, F.ceil(F.col("size") * share / 100)).otherwise(
        F.greatest(F.lit(1), F.col("filled") - _spoiled(differ, share)))
    return (entries.withColumn("left", F.count("*").over(of_doc)).filter(F.col("left") >= need)
            .withColumn("known", F.col("left") / F.col("filled"))
            .withColumn("left", F.col("left") + 1 - F.row_number().over(of_doc.orderBy("frequency", "signature")))
            .filter(F.col("left") >= need).drop("frequency"))


def _spoiled(differ: Column, share: int) -> Column:
    """The most signatures of a longer text that so many differences change."""
    parts = F.when(F.col("band") % 2 == 0, F.pow(F.lit(2), F.col("band") / 2)).otherwise(
        F.pow(F.lit(2), (F.col("band") - 1) / 2) * share / 100)
    return F.least(2 * differ, differ + F.ceil(parts / 3) + 1)


def _join_to_some(entries: DataFrame, docs: DataFrame, shingle: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Compare documents with a few others of another label, until hardly any join.

    All documents that share a signature meet the same one of them: first the one
    with the largest part of its signatures ``known`` from other documents, as the origin of
    a group has.  Then signatures are dealt into ``_FEW`` lots, with a document drawn for each
    lot in every round.  So each is compared with a few others however large its group is.
    Returns the links found, and the entries of signatures that still have several labels.
    """
    links, lot = [], F.pmod("signature", F.lit(_FEW))
    while True:
        draw = F.xxhash64("doc", lot, F.lit(len(links))).cast("double") if links else -F.col("known")
        drawn = entries.groupBy("signature").agg(F.min(F.struct(draw.alias("draw"), "doc", "label", "size")).alias("other"))
        pairs = (entries.join(drawn, "signature").filter(F.col("label") != F.col("other.label"))
                 .filter(_sizes_allow("size", "other.size", similarity))
                 .groupBy("doc", "label", lot.alias("lot")).agg(F.min("other").alias("other"))
                 .select("label", F.col("other.label").alias("label_b"), F.least("doc", "other.doc").alias("a"),
                         F.greatest("doc", "other.doc").alias("b")).dropDuplicates(["a", "b"]).checkpoint())
        found = similar(pairs.select("a", "b"), docs, shingle, similarity).checkpoint()
        links.append(found)
        if found.count() * 50 <= pairs.count():
            return reduce(DataFrame.union, links), entries
        joined = components(pairs.join(found, ["a", "b"], "left_semi").select(F.col("label").alias("a"),
                                                                             F.col("label_b").alias("b")))
        entries = (entries.join(joined, F.col("label") == F.col("id"), "left")
                   .withColumn("label", F.coalesce("component", "label")).drop("id", "component"))
        mixed = entries.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
        entries = entries.join(mixed.select("signature"), "signature", "left_semi").checkpoint()


def _meetings(entries: DataFrame, similarity: float) -> DataFrame:
    """``entries`` next to those (``_b``) of larger texts, or as large ones, with the same signature.

    Of two short texts, the larger one allows only partners up to a size that
    what it has left can cover.  So it meets other texts by signature and class of size.  In a
    large group of copies nearly all pairs fail this test, and they are never joined.
    """
    share, short = round(similarity * 100), F.col("band") == 2 * _SHORT
    size_class = lambda size: F.when(short, F.floor(16 * F.log2(size))).otherwise(0)
    smaller = (entries.filter(~short | (F.col("left") * (100 + share) >= 2 * share * F.col("size")))
               .withColumn("class", size_class(F.col("size"))))
    covered = F.least("size", F.floor(F.col("left") * (100 + share) / share) - F.col("size"))
    classes = F.sequence(size_class(F.ceil(F.col("size") * share / 100)), size_class(covered))
    larger = entries.select("signature", *[F.col(c).alias(f"{c}_b") for c in ("doc", "label", "size", "filled", "left")],
                            F.explode(classes).alias("class"))
    return smaller.join(larger, ["signature", "class"])


def _pairs_with_enough_left(entries: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of different labels that have enough signatures left from a common one on."""
    share = round(similarity * 100)
    left, both = F.least("left", "left_b"), F.col("size") + F.col("size_b")
    enough = F.when(F.col("band") == 2 * _SHORT, left * (100 + share) >= both * share).otherwise(
        F.greatest("filled", "filled_b") - left <= _spoiled(F.floor(both * (100 - share) / (100 + share)), share))
    return (_meetings(entries, similarity)
            .filter("label <> label_b AND (size < size_b OR size = size_b AND doc < doc_b)")
            .filter(_sizes_allow("size", "size_b", similarity) & enough)
            .select(F.col("doc").alias("a"), F.col("doc_b").alias("b")).distinct())


def _members(docs: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """(``row``, ``doc_id``, ``n_shingles``, ``group``) of ``docs`` with ``row``, ``doc_id`` and ``text``."""
    ensure_checkpoint_dir(docs.sparkSession)
    sets = _summaries(docs, shingle, similarity).checkpoint()
    classes = (sets.filter("n_shingles > 0").groupBy("n_shingles", "d1", "d2")
               .agg(F.min_by("few", "row").alias("few"), F.min("row").alias("id")))

    shared = classes.select("id", F.col("n_shingles").alias("size"), F.explode("few").alias("signature"))
    least = shared.groupBy("signature").agg(F.min(F.struct("id", "size")).alias("least"), F.count("*").alias("n"))
    first = (shared.join(least.filter("n > 1"), "signature")
             .filter((F.col("id") != F.col("least.id")) & _sizes_allow("size", "least.size", similarity))
             .groupBy(F.col("id").alias("a")).agg(F.min("least.id").alias("b")))
    links = similar(first, docs, shingle, similarity).checkpoint()
    groups = components(links).checkpoint()

    labels = (classes.select("id").join(groups, "id", "left")
              .select(F.col("id").alias("row"), F.coalesce("component", "id").alias("label")).checkpoint())
    entries = _shared_signatures(docs.join(_small(labels), "row"), shingle, similarity)
    more, kept = _join_to_some(_enough_left(entries, similarity).checkpoint(), docs, shingle, similarity)
    second = _pairs_with_enough_left(kept, similarity)
    links = links.union(more).union(similar(second, docs, shingle, similarity))

    groups = components(links).withColumnRenamed("component", "_c")
    found = (classes.select("n_shingles", "d1", "d2", "id").join(groups, "id", "left")
             .select("n_shingles", "d1", "d2", F.coalesce("_c", "id").alias("group")))
    return (sets.drop("few").join(found, ["n_shingles", "d1", "d2"], "left")
            .select("row", "doc_id", "n_shingles", "group"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``): the smallest id that links of similar documents lead to."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    members = _members(_with_rows(docs, "doc_id", "text"), similarity, shingle).checkpoint()
    least = members.filter("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return members.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _sizes_allow(a: str, b: str, similarity: float):
    share = round(similarity * 100)
    return F.least(F.col(a), F.col(b)) * 100 >= F.greatest(F.col(a), F.col(b)) * share


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_first_copies(docs: DataFrame, similarity: float = 0.8, shingle: int = 5) -> DataFrame:
    """One row, that with the smallest id, of each group of near copies; texts without words all stay."""
    keyed = _with_rows(docs, "doc_id", "text")
    members = _members(keyed.select("row", F.col("doc_id").cast("long").alias("doc_id"), "text"), similarity, shingle)
    members = members.filter("group IS NOT NULL").groupBy("group", "row").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("place"), F.count("*").alias("n")).checkpoint()
    first = members.groupBy("group").agg(F.min("place").alias("first"))
    # Few rows are dropped or repeated, so the texts stay where they are.
    touched = (members.join(first, "group").filter((F.col("place") != F.col("first")) | (F.col("n") > 1))
               .select("row", (F.col("place") == F.col("first")).alias("stays")).checkpoint())
    once = keyed.join(_small(touched.filter("stays").select("row")), "row", "left_semi").dropDuplicates(["row"])
    return keyed.join(_small(touched.select("row")), "row", "left_anti").unionByName(once).select(
        *[f"`{c}`" for c in docs.columns])
