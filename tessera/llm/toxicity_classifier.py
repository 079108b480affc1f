"""Toxicity classifier: a convolutional network over hashed word embeddings, trained with NumPy.

Filters that read one, two and three words in a row run over the whole text. The strongest answer of each filter is taken in
every stretch of 32 words; the mean and the largest of these say how much of a text is toxic, and how toxic its worst part
is. Words are embedded together with their beginnings, so that unseen forms of a known stem count too.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import BoundedCache, add_columns, texts_of
from tessera.llm.decontamination import words_of
from tessera.llm.quality_classifier import held_out
from tessera.sources.tables import read_table

TRAINING_DOCS = 5_000
WIDTHS, FILTERS, SIZE, STRETCH = (1, 2, 3), 8, 8, 32
BATCH_WORDS = 30_000
# Common words that tell the languages with an own threshold apart.
COMMON_WORDS = {
    "en": "the of and to is that",
    "de": "der die das und ist nicht",
    "fr": "le les et des est dans",
    "es": "el los que y las por",
}
_LANGUAGE = {word.encode(): i for i, words in enumerate(COMMON_WORDS.values(), 1) for word in words.split()}


def _slots(word: bytes) -> int:
    """Four 16-bit hashes: of the word and of its first three, four and five letters."""
    text = word.decode()
    return sum(zlib.crc32(part.encode()) % 2**16 << 16 * i for i, part in enumerate((text, text[:3] + "-", text[:4] + "-", text[:5] + "-")))


_SLOTS = BoundedCache(_slots)


def encode(text: str) -> tuple[np.ndarray, int]:
    """The slots of each word, and the number of the language whose common words are most frequent (0: none of them)."""
    words = words_of(text)
    seen = np.bincount([_LANGUAGE[w] for w in words if w in _LANGUAGE], minlength=len(COMMON_WORDS) + 1)
    return np.array([_SLOTS[w] for w in words], np.uint64), int(seen.argmax()) if seen.any() else 0


class Network:
    """Embeddings, filters and output weights; ``learn`` takes one Adagrad step."""

    def __init__(self) -> None:
        rng, outputs = np.random.default_rng(1), len(WIDTHS) * FILTERS
        self.words = rng.normal(0, 0.01, (2**16, SIZE)).astype("f4")
        self.filters = rng.normal(0, 0.5, (sum(WIDTHS), SIZE, FILTERS)).astype("f4")
        self.output = np.append(np.full(2 * outputs, 0.1), -2).astype("f4")
        self.thresholds = np.zeros(len(COMMON_WORDS) + 1, "f4")
        self.steps = [np.full_like(a, 0.01) for a in (self.words, self.filters, self.output)]

    def pack(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, words=self.words, filters=self.filters, output=self.output, thresholds=self.thresholds)
        return out.getvalue()

    @classmethod
    def unpack(cls, data: bytes) -> Network:
        network = cls()
        network.__dict__.update(np.load(io.BytesIO(data)))
        return network

    def _read(self, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Lays the texts out in stretches and runs the filters over them."""
        gap = max(WIDTHS) - 1  # after each text, so that no filter reads on in the next one
        counts = np.array([-(-(len(t) + gap) // STRETCH) for t in texts])
        begins = np.cumsum(counts) - counts
        flat, live = np.zeros(counts.sum() * STRETCH + gap, np.uint64), np.zeros(counts.sum() * STRETCH + gap, bool)
        for text, begin in zip(texts, begins * STRETCH):
            flat[begin : begin + len(text)] = text
            live[begin : begin + len(text)] = True
        slots = [(flat >> np.uint64(16 * i)).astype(np.uint16) for i in range(4)]
        words = sum(self.words.take(s, 0) for s in slots)
        words[~live] = 0
        answers = words @ self.filters.transpose(1, 0, 2).reshape(SIZE, -1)
        size, at, parts = len(flat) - gap, 0, []
        for width in WIDTHS:
            parts.append(sum(answers[j : j + size, (at + j) * FILTERS : (at + j + 1) * FILTERS] for j in range(width)))
            at += width
        answers = np.concatenate(parts, 1)
        answers[~live[:size]] = 0
        return counts, begins, slots, words, live, answers.reshape(-1, STRETCH, answers.shape[1])

    def _pool(self, best: np.ndarray, counts: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return np.concatenate([np.add.reduceat(best, begins) / counts[:, None], np.maximum.reduceat(best, begins),
                               np.ones((len(counts), 1))], 1).astype("f4")

    def margins(self, texts: list[np.ndarray]) -> np.ndarray:
        counts, begins, *_, answers = self._read(texts)
        return self._pool(np.maximum(answers.max(1), 0), counts, begins) @ self.output

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, rate: float = 0.1) -> None:
        counts, begins, slots, words, live, answers = self._read(texts)
        places = answers.argmax(1)
        best = np.maximum(np.take_along_axis(answers, places[:, None], 1)[:, 0], 0)
        pooled = self._pool(best, counts, begins)
        error = (weights * (1 / (1 + np.exp(-np.clip(pooled @ self.output, -30, 30))) - labels) / len(texts)).astype("f4")
        outputs, own = best.shape[1], np.repeat(np.arange(len(texts)), counts)
        back = (error / counts)[own, None] * self.output[:outputs]
        back += (best == pooled[own, outputs:-1]) * error[own, None] * self.output[outputs:-1]
        stretch, output = np.nonzero(back * (best > 0))
        value, place = back[stretch, output], stretch * STRETCH + places[stretch, output]
        change, at, rows, parts = np.zeros_like(self.filters), 0, [], []
        for i, width in enumerate(WIDTHS):
            mine = output // FILTERS == i
            for j in range(width):
                spread = np.zeros((mine.sum(), FILTERS), "f4")
                spread[np.arange(len(spread)), output[mine] % FILTERS] = value[mine]
                change[at + j] = words[place[mine] + j].T @ spread
                rows.append(place[mine] + j)
                parts.append(spread @ self.filters[at + j].T)
            at += width
        rows = np.concatenate(rows)
        parts = np.concatenate(parts) * live[rows, None]
        used, inverse = np.unique(np.concatenate([s[rows] for s in slots]), return_inverse=True)
        embedded = np.zeros((len(used), SIZE), "f4")
        np.add.at(embedded, inverse, np.tile(parts, (4, 1)))
        for array, step, which, slope in ((self.words, self.steps[0], used, embedded), (self.filters, self.steps[1], ..., change),
                                          (self.output, self.steps[2], ..., error @ pooled)):
            step[which] += slope**2
            array[which] -= rate * slope / np.sqrt(step[which])


def _threshold(margins: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the fewest wrong calls, of which misses count three times, as in training.

    It moves away from zero only where that saves enough of them, so few rows don't move it far.
    """
    ordered = np.sort(margins)
    cuts = np.append(0, (ordered[1:] + ordered[:-1]) / 2)
    wrong = [3 * (labels & (margins < cut)).sum() + (~labels & (margins >= cut)).sum() + 2 * abs(cut) for cut in cuts]
    return float(cuts[int(np.argmin(wrong))])


def fit(texts: list[str], labels: list[int], rounds: int = 3) -> Network:
    """Trains on four fifths of the texts and sets each language's threshold on the rest."""
    network, rng = Network(), np.random.default_rng(2)
    rows, labels = [encode(t) for t in texts], np.array(labels, np.int64)
    taught = [i for i in range(len(rows)) if i % 5]
    weight = np.where(labels == 1, 3.0, 1.0)
    for _ in range(rounds):
        rng.shuffle(taught)
        for i in range(0, len(taught), 16):
            own = taught[i : i + 16]
            network.learn([rows[j][0] for j in own], labels[own], weight[own])
    kept = np.arange(0, len(rows), 5)
    margins = np.array([network.margins([rows[i][0]])[0] for i in kept])
    for language in range(len(network.thresholds)):
        own = np.array([rows[i][1] == language for i in kept], bool)
        if own.any():
            network.thresholds[language] = _threshold(margins[own], labels[kept[own]] == 1)
    return network


def train(docs: DataFrame, label: str, text: str = "text", key: str = "doc_id", most: int = TRAINING_DOCS) -> bytes:
    """Fits a network (2 MB) on labelled documents in one task.

    At most about ``most`` documents are used, chosen by a hash of their key and text, so that the task stays bounded however
    many labels there are. Rows without a label are left out; a null text is an empty one. Without labelled rows the
    network is untrained and calls nothing toxic.
    """
    rows = docs.where(F.col(label).isNotNull())
    share = min(1.0, most / max(1, rows.count()))
    chosen = rows.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
                         F.xxhash64(key, text).alias("order")).where(F.pmod("order", F.lit(10**9)) < int(share * 10**9))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [pair for b in batches for pair in zip(texts_of(b, "text"), b.column("label").to_pylist())]
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array([fit(*zip(*pairs)).pack()], pa.binary())], names=["network"])

    found = chosen.repartition(1).sortWithinPartitions("order", "label").select("text", "label").mapInArrow(run, "network binary").first()
    return bytes(found[0]) if found else Network().pack()


def score(docs: DataFrame, network: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the likelihood that a text is toxic; one half is the threshold of the text's language.

    Whole texts are read. The language is told from the text itself. Null and empty texts have no words and all score the same.
    A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    loaded: list[Network] = []

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not loaded:
            loaded.append(Network.unpack(shared.value))
        model, margins, waiting, words = loaded[0], [], [], 0
        texts = texts_of(batch, text)
        for i, value in enumerate(texts, 1):
            waiting.append(encode(value))
            words += len(waiting[-1][0])
            if words >= BATCH_WORDS or i == len(texts):
                margins.append(model.margins([w for w, _ in waiting]) - model.thresholds[[language for _, language in waiting]])
                waiting, words = [], 0
        return [pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(margins or [[]]), -30, 30).astype(np.float64))))]

    return add_columns(docs, keep, "score double", compute)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Scores every document after learning from the labels of documents that aren't held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    network = train(docs.join(labels, "doc_id"), "toxic")
    return score(docs, network, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
