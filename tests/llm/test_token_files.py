"""Token files: exact round trips against the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm.elias_fano import EliasFano
from strata.llm.token_files import TextEncoder, corpus_tokens, read_token_files, write_token_files

# Invented texts with odd white space, marks, digits, emoji, special strings and no letters.
TEXTS = ["The THE the. it's, don't!", None, "", "   \n ", "a\tb\x0bc d e", "É é. T̈. Straße ΣΑΣ", "12 3.5,",
         "<|endoftext|> x<|endoftext|>.", "word" * 4000, "x., ., .x ,a. a,.", "日本語 текст 🙂.", "ﬁne ½ Å İ.", "tion, and the " * 900]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5000), max_size=700))
def test_elias_fano_round_trip(gaps):
    values = np.cumsum(np.array(gaps, np.int64))
    coded = EliasFano.encode(values)
    assert coded.decode().tolist() == values.tolist()
    assert [coded.select(i) for i in range(0, len(values), 7)] == values[::7].tolist()


@pytest.mark.parametrize("joined", [False, True])
def test_ids_by_word_are_those_of_the_whole_text(joined):
    encoder = TextEncoder(path("word_bpe_49k.json"), by_word=True)
    texts = [" ".join(x or "" for x in TEXTS)] if joined else TEXTS
    ids, sizes = encoder.encode(pa.array(texts))
    got = [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
    assert got == [x.ids for x in encoder.full.encode_batch([x or "" for x in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name,end,by_word", [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 50256, False)])
def test_files_give_back_every_document(spark, tmp_path, name, end, by_word):
    rows = [(100 - i, t, "x") for i, t in enumerate(TEXTS)] + [(97, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, start STRING")
    write_token_files(docs, f"{tmp_path}/ids", path(name), end, by_word)
    found = sorted(read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path(name)), 0
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    want = sorted((d, [*tokenizer.encode(t or "", add_special_tokens=False).ids, end]) for d, t, _ in rows)
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == want
    for r in found:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens


def test_index_columns_and_empty_table(spark):
    schema = "doc_id LONG, text STRING"
    (row,) = corpus_tokens(spark.createDataFrame([(5, None)], schema)).collect()
    assert tuple(row) == (5, 0, 1, zlib.crc32((2).to_bytes(4, "little")))
    assert corpus_tokens(spark.createDataFrame([], schema)).count() == 0
