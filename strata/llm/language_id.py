"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes.  Filters over 2, 3 and 4
neighbouring bytes are max-pooled over each window and feed a softmax layer;
the probabilities of a text's windows, weighted by their bytes, add up to its
prediction.  As inputs are single bytes, a filter is a sum of table lookups.

The network is trained with numpy on at most ``per_language`` labelled texts
of each language (a few windows of each, so some hundred kilobytes per
language) and then applied to every window of every text inside Spark tasks.

NULL texts and texts without a letter are ``und`` with score 0, and so is every
text if no labelled one has letters.  Repeated rows get equal predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.words import text_bytes
from strata.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"

# Input classes: 0 padding, 1 other ASCII, 2 white space, 3-28 letters, from 29 bytes of non-ASCII characters.
_CLASS = np.ones(256, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 2
_CLASS[97:123] = _CLASS[65:91] = np.arange(3, 29)
_CLASS[128:] = np.arange(29, 157)
_CLASSES = 157


@dataclass
class ByteNetwork:
    """``taps[width]``: (position, input class, filter); ``out`` and ``bias``: the softmax layer."""

    languages: list[str]
    taps: dict[int, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, {w: draw(w, _CLASSES, FILTERS) for w in WIDTHS},
                   draw(len(WIDTHS) * FILTERS, len(languages)), np.zeros(len(languages), np.float32))

    def pool(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The largest response of each filter in each window, and where it was."""
        pooled, at = [], {}
        for width, taps in self.taps.items():
            size = windows.shape[1] - width + 1
            response = taps[0][windows[:, :size]]
            for k in range(1, width):
                response += taps[k][windows[:, k:k + size]]
            if places:
                at[width] = response.argmax(axis=1)
            pooled.append(response.max(axis=1))
        return np.maximum(np.concatenate(pooled, axis=1), 0), at

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.pool(windows)[0] @ self.out + self.bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy, in the order of ``weights``."""
        pooled, at = self.pool(windows, places=True)
        error = _softmax(pooled @ self.out + self.bias)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.out.T) * (pooled > 0)
        grads, rows, filters = [], np.arange(len(windows))[:, None], np.arange(FILTERS)
        for i, (width, taps) in enumerate(self.taps.items()):
            grad = np.zeros_like(taps)
            for k in range(width):
                np.add.at(grad[k], (windows[rows, at[width] + k], filters), back[:, i * FILTERS:(i + 1) * FILTERS])
            grads.append(grad)
        return [*grads, pooled.T @ error, error.sum(axis=0)]

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.taps.values(), self.out, self.bias]

    def fit(self, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator,
            steps: int = 400, batch: int = 128, rate: float = 0.02) -> None:
        """Adam on random batches."""
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(labels), batch)
            for w, m, v, g in zip(self.weights, first, second, self.gradients(windows[pick], labels[pick])):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (1 - step / steps) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, padded with class 0, the text each is from, and its bytes."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    length = np.minimum(sizes[text] - start, WINDOW)
    at = (offsets[:-1][text] + start)[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < length[:, None]
    return np.where(inside, _CLASS[data[np.where(inside, at, 0)]] if len(data) else 0, 0), text, length


def add_noise(windows: np.ndarray, labels: np.ndarray, languages: list[str],
              rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each window once more with its bytes in random order, labelled as a further language ``und``."""
    order = np.argsort(rng.random(windows.shape) + (windows == 0), axis=1)
    return (np.concatenate([windows, np.take_along_axis(windows, order, 1)]),
            np.r_[labels, np.full(len(labels), len(languages))], [*languages, UNKNOWN])


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
          per_language: int = 400, per_text: int = 4, seed: int = 7,
          with_noise: bool = False) -> ByteNetwork | None:
    """Fit a network on a bounded, repeatable sample of labelled texts; None without any.

    ``with_noise`` adds ``und`` as a language, learnt from the same texts with their bytes in random order.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & has_letters(F.col(text)))
    room = F.greatest(F.length(text) - WINDOW, F.lit(0))
    pieces = F.array(*[F.substring(F.col(text), (room * i / max(1, per_text - 1)).cast("int") + 1, F.lit(WINDOW))
                       for i in range(per_text)])
    place = F.xxhash64(doc_id, F.lit(seed))
    # Each part of a frequent language is cut down by a task of its own, before one task ranks what is left.
    first = lambda *keys: F.row_number().over(Window.partitionBy("lang", *keys).orderBy(place, doc_id))
    rows = (labelled.select(F.col(lang).alias("lang"), F.col(doc_id).alias(doc_id), pieces.alias("pieces"))
            .withColumn("_part", F.pmod(place, F.lit(64)))
            .withColumn("_n", first("_part")).filter(F.col("_n") <= per_language)
            .withColumn("_n", first()).filter(F.col("_n") <= per_language)
            .orderBy("lang", "_n").select("lang", F.explode(F.array_distinct("pieces")).alias("piece")).collect())
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    windows, source, _ = cut_windows(pa.array([r.piece for r in rows]))
    labels = np.array([languages.index(r.lang) for r in rows])[source]
    rng = np.random.default_rng(seed)
    if with_noise:
        windows, labels, languages = add_noise(windows, labels, languages, rng)
    network = ByteNetwork.new(languages, rng)
    network.fit(windows, labels, rng)
    return network


def predict_language(text: Column, network: ByteNetwork | None) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text."""
    kind = "struct<lang: string, score: double>"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown.cast(kind)

    @F.arrow_udf(kind)
    def classify(texts: pa.Array) -> pa.Array:
        total = np.zeros((len(texts), len(network.languages)))
        step = 512
        cut = np.cumsum(np.diff(text_bytes(texts)[1])) // (1 << 20)
        for a, b in zip(edges := np.r_[0, np.flatnonzero(np.diff(cut)) + 1], np.r_[edges[1:], len(texts)]):
            windows, source, length = cut_windows(texts.slice(a, b - a))
            for i in range(0, len(windows), step):
                part = network.probabilities(windows[i:i + step]) * length[i:i + step, None]
                np.add.at(total, source[i:i + step] + a, part)
        best = total.argmax(axis=1)
        score = total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-12)
        return pa.StructArray.from_arrays([pa.array(np.array(network.languages, object)[best], pa.string()),
                                           pa.array(score.clip(0, 1))], ["lang", "score"])

    return F.when(has_letters(text), classify(text)).otherwise(unknown)


def _held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by the checksum of their id, that no network learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a network that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    network = train(docs.filter(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), predict_language(F.col("text"), network).alias("_p"))
    return found.select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), F.col("_p.score").alias("score"))


def keep_known_languages(docs: DataFrame, sure: float = 0.9) -> DataFrame:
    """The documents with letters, but without those that a network takes for random letters.

    It learns from three quarters of the labelled documents.  The others show
    how high clean texts score as noise, but for the highest hundredth or two, as
    labelled texts may be garbled themselves; only texts well above that, and at
    least ``sure``, go.
    A text that doesn't fill a window shows little, so its score counts in part.
    Without labelled documents, all texts with letters stay.
    A language that no labelled text is in can look like noise, too.
    """
    letters, held_out = has_letters(F.col("text")), _held_out()
    network = train(docs.filter(~held_out), with_noise=True)
    if network is None:
        return docs.filter(letters)
    found = predict_language(F.col("text"), network)
    filled = F.least(F.octet_length("text") / WINDOW, F.lit(1.0))
    noise = F.when(found["lang"] == UNKNOWN, found["score"] * filled).otherwise(0.0)
    clean = (docs.filter(held_out & F.col("lang").isNotNull() & letters)
             .agg(F.percentile_approx(noise, 0.98, 10_000)).first()[0] or 0.0)
    return docs.filter(letters & (noise <= max(sure, (1 + clean) / 2)))
