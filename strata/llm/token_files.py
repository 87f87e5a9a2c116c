"""Training files of token ids, with Elias-Fano coded document boundaries.

Documents are range-partitioned and sorted by id, encoded, and packed into
blocks: one array of the ids of many documents, and where each document ends.
Blocks are rows of a Parquet table, so they can be written to and read from any
store that Spark reaches, and a lost task is simply written again.  Looking up
one document needs its block and two ``select`` calls, no table of offsets.

NULL and empty texts hold the end id alone.  Documents that share an id are
all kept, side by side; a NULL id comes first.  An empty table gives an empty
one.  Other columns aren't stored.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from strata.llm.elias_fano import EliasFano
from strata.llm.words import hash_spans, in_slices, text_bytes, word_spans
from strata.session import work_path
from strata.sources.tables import read_table

BLOCKS = ("part INT, block INT, doc_ids ARRAY<LONG>, n_tokens LONG, id_bytes INT, ids BINARY, "
          "low_bits INT, low BINARY, high BINARY, samples BINARY")


def fold_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes with letters up to U+00FF in lower case, and which bytes belong to such letters."""
    # Letters from U+00C0 on are C3 and a second byte; 97 and B7 are the signs for times and divided by.
    first = (data == 0xC3) & ~np.isin(np.r_[data[1:], np.uint8(0)], [0x97, 0xB7])
    second = np.r_[False, first[:-1]]
    upper = (data >= 65) & (data <= 90)
    letter = upper | (data >= 97) & (data <= 122) | first | second
    return np.where(upper | second & (data <= 0x9E), data + np.uint8(32), data), letter


class TextEncoder:
    """Token ids of whole texts.

    ``by_word`` is for tokenizers that drop white space, ignore case and mark
    the last piece of a word with ``</w>``: there a text's ids are those of its
    words in a row, and each distinct word is encoded once, until there are
    more than ``cache_size``.
    """

    def __init__(self, path: str, by_word: bool, cache_size: int = 2_000_000):
        self.full, self.by_word, self.cache_size = Tokenizer.from_file(path), by_word, cache_size
        if by_word:
            self.plain = Tokenizer(self.full.model)
            self.plain.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self.full.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        """Known words: their hashes in ascending order, and where in ``ids`` theirs begin and how many they are."""
        self.hash, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        if self.by_word:
            return self._encode_by_word(texts)
        ids = [x.ids for x in self.full.encode_batch_fast([x or "" for x in texts.to_pylist()],
                                                          add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.int64), np.array([len(x) for x in ids], np.int64)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        start, end = word_spans((data != 32) & (data != 10), offsets)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        folded, letter = fold_letters(data)
        others = np.r_[0, np.cumsum(~letter)]
        # A full stop or comma after letters is a word of its own.
        last = end - 1
        marked = np.flatnonzero((last > start) & np.isin(data[last], [44, 46]) & (others[last] == others[start]))
        start, end = np.insert(start, marked + 1, last[marked]), np.insert(end, marked, last[marked])

        found, at, word = np.unique(hash_spans(folded, start, end), return_index=True, return_inverse=True)
        if len(self.hash) > self.cache_size:
            self._forget()
        new = ~np.isin(found, self.hash, assume_unique=True)
        a, b = start[at[new]], end[at[new]]
        self._learn(found[new], data, folded, a, b, others[a] == others[b])
        place = np.searchsorted(self.hash, found)
        size = self.size[place][word]
        done = np.r_[0, np.cumsum(size)]
        ids = self.ids[np.arange(done[-1]) + np.repeat(self.first[place][word] - done[:-1], size)]
        return ids, np.diff(done[np.searchsorted(start, offsets)])

    def _learn(self, hashes: np.ndarray, data: np.ndarray, folded: np.ndarray, start: np.ndarray, end: np.ndarray,
               letters: np.ndarray) -> None:
        """Encode new words: those of letters all at once, in one text, and the others one by one."""
        size, first, ids = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64), [self.ids]
        if letters.any():
            length = (end - start)[letters] + 1
            stop = np.cumsum(length)
            text = np.r_[folded, np.uint8(32)][np.arange(stop[-1]) + np.repeat(start[letters] - stop + length, length)]
            text[stop - 1] = 32
            ids.append(np.array(self.plain.encode_batch_fast([text.tobytes().decode()], add_special_tokens=False)[0].ids,
                                np.uint32))
            size[letters] = np.diff(np.flatnonzero(self.ends_word[ids[-1]]), prepend=-1)
        others = [data[a:b].tobytes().decode() for a, b in zip(start[~letters], end[~letters])]
        found = [x.ids for x in self.full.encode_batch_fast(others, add_special_tokens=False)]
        size[~letters] = [len(x) for x in found]
        ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        order = np.r_[np.flatnonzero(letters), np.flatnonzero(~letters)]
        first[order] = len(self.ids) + np.cumsum(size[order]) - size[order]
        place = np.searchsorted(self.hash, hashes)
        self.hash, self.ids = np.insert(self.hash, place, hashes), np.concatenate(ids)
        self.first, self.size = np.insert(self.first, place, first), np.insert(self.size, place, size)


@lru_cache(maxsize=1)
def _encoder(path: str, by_word: bool) -> TextEncoder:
    """One for all tasks of a worker."""
    return TextEncoder(path, by_word)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, by_word: bool = False,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids in the order of ``doc_id``."""
    id_type = "<u2" if max(end_id, Tokenizer.from_file(tokenizer).get_vocab_size()) < 1 << 16 else "<u4"

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer, by_word), TaskContext.get().partitionId()
        for k, batch in enumerate(in_slices(batches, "text")):
            ids, sizes = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype(id_type)
            ends = EliasFano.encode(np.cumsum(sizes + 1))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([k], pa.int32()),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "n_tokens": [len(ids)], "id_bytes": pa.array([ids.itemsize], pa.int32()), "ids": [ids.tobytes()],
                "low_bits": pa.array([ends.low_bits], pa.int32()), "low": [ends.low], "high": [ends.high],
                "samples": [ends.samples]})

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(pack, BLOCKS).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` among all ids, ``n_tokens``, and ``ids`` as 32-bit numbers."""
    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ends = EliasFano(len(block["doc_ids"]), *(block[x] for x in ("low_bits", "low", "high", "samples")))
                ends = ends.decode()
                ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}").astype("<u4")
                starts = np.r_[0, ends[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(block["doc_ids"], pa.int64()), "start": starts + block["start"],
                    "n_tokens": ends - starts,
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(before(Window.orderBy("part"))), F.lit(0)).alias("_part_start"))
    starts = blocks.select("part", "block", "n_tokens").join(parts, "part").select("part", "block", (
        F.col("_part_start") + F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy("block"))),
                                          F.lit(0))).alias("start"))
    if blocks.count() <= 1_000_000:  # a few bytes each; beyond that the blocks are shuffled instead
        starts = F.broadcast(starts)
    return blocks.join(starts, ["part", "block"]).mapInArrow(
        unpack, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY")


def corpus_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` and read back each document's place, length and checksum."""
    spark = docs.sparkSession
    path = work_path(spark, "token_files")
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                      end_id=2, by_word=True)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents."""
    return corpus_tokens(read_table(spark, folder, "documents"))
