"""The language network: held-out accuracy, odd texts, and gradients."""

import random
import zlib

import numpy as np
import pyarrow as pa

from strata.llm.language_id import WINDOW, ByteNetwork, cut_windows, document_languages, keep_known_languages
from tests.llm.conftest import table_folder

SCHEMA = "doc_id LONG, text STRING, lang STRING"


def made_up_documents(n=240):
    """Random words from the syllables of three invented languages, and odd texts."""
    rng = random.Random(3)
    syllables = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "ung", "eit", "er"], "xc": ["éa", "oux", "ñi", "ç"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randrange(4, 300))), lang)
            for i in range(n) for lang in [rng.choice(list(syllables))]]
    return rows + [(900, None, "xa"), (901, "", None), (902, "12 + 34 = !?", "xb"), (903, "kalomi " * 40_000, None)]


def test_held_out_accuracy_and_odd_texts(spark, tmp_path):
    rows = made_up_documents()
    found = {r.doc_id: r for r in document_languages(spark, table_folder(
        spark, tmp_path, documents=(rows, SCHEMA))).collect()}
    held = [(found[d].lang_pred, lang) for d, _, lang in rows if d < 900 and found[d].held_out]
    assert len(held) > 30 and np.mean([a == b for a, b in held]) > 0.95
    assert [(found[d].lang_pred, found[d].score) for d in (900, 901, 902)] == [("und", 0.0)] * 3
    assert found[903].lang_pred == "xa" and all(0 <= r.score <= 1 for r in found.values())


def test_unknown_languages_go(spark):
    docs = spark.createDataFrame(made_up_documents(60), SCHEMA)
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(60), 903}


def test_random_letters_go(spark):
    # Made up: the letters of the clean documents in random order.
    rng, rows = random.Random(4), made_up_documents()
    noise = [(1000 + i, "".join(rng.sample(text, len(text))), None) for i, text, _ in rows[:40] if len(text) > 500]
    kept = {r.doc_id for r in keep_known_languages(spark.createDataFrame(rows + noise, SCHEMA)).collect()}
    assert len(noise) > 20 and kept == {*range(240), 903}


def test_garbled_labelled_texts_do_not_keep_noise(spark):
    # Made up: as above, and one held-out text with a label is noise itself.
    rng, rows = random.Random(4), made_up_documents()
    noise = ["".join(rng.sample(text, len(text))) for _, text, _ in rows[:60] if len(text) > 500]
    held_out = next(i for i in range(5000, 5100) if zlib.crc32(str(i).encode()) % 4 == 2)
    odd = [(held_out, noise[0], "xa"), *[(1000 + i, text, None) for i, text in enumerate(noise[1:])]]
    kept = {r.doc_id for r in keep_known_languages(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert len(noise) > 20 and kept - {held_out} == {*range(240), 903}


def test_without_labels_or_rows(spark, tmp_path):
    rows = [(1, "some words", None), (2, None, None)]
    assert [r.doc_id for r in keep_known_languages(spark.createDataFrame(rows, SCHEMA)).collect()] == [1]
    folder = table_folder(spark, tmp_path, documents=([], SCHEMA))
    assert document_languages(spark, folder).count() == 0


def test_windows_cover_whole_texts():
    texts = ["a" * (WINDOW + 1), None, "b"]
    windows, source, length = cut_windows(pa.array(texts))
    assert source.tolist() == [0, 0, 2] and length.tolist() == [WINDOW, 1, 1]
    assert (windows > 0).sum(axis=1).tolist() == length.tolist()


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.new(["a", "b"], rng)
    windows, labels = rng.integers(1, 40, (6, 30)), np.array([0, 1, 0, 1, 1, 0])
    loss = lambda: -np.log(network.probabilities(windows)[np.arange(6), labels].astype(float)).mean()
    for weight, grad in zip(network.weights, network.gradients(windows, labels)):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        old, step, here = weight[at], 1e-3, loss()
        sides = []
        for move in (step, -step):
            weight[at] = old + move
            sides.append((loss() - here) / move)
        weight[at] = old
        # Where two places of a window compete for the maximum, only one side's slope is the gradient.
        assert min(abs(side - grad[at]) for side in sides) < 0.02 * abs(grad[at])
