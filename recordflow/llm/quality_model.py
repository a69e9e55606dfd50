"""Text quality by random-indexing word vectors and a small neural network.

Every word gets a fixed random index vector of a few plus and minus ones.  The
vector of a word is the sum of the index vectors of its neighbours over the
whole corpus, so words used alike get alike vectors without training.  A
document is the mean of its words' vectors; a two-layer network learns the
label from it, and its probabilities are calibrated by a temperature.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import by_text
from recordflow.session import checkpointed
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

#: Words that make up at least this share of the corpus have a vector of their own.  There cannot be more than
#: half a million of them, however large the corpus, so every task can hold their vectors.
RAREST = 2e-6
DIMENSIONS = 32
#: Plus or minus ones in an index vector.
ONES = 2
HIDDEN = 32
#: Labelled texts that the network is fitted on at most; word vectors use all rows.
MAX_EXAMPLES = 30_000

_TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Numbers of marks for what a word's own letters do not tell; the words' numbers follow.
AGAIN, CAPITALS, RARE, MARKS = 0, 1, 2, 3
_ROWS_AT_ONCE = 256


def _slices(batches):
    for batch in batches:
        for at in range(0, len(batch), _ROWS_AT_ONCE):
            yield [t for t in batch.column(0).slice(at, _ROWS_AT_ONCE).to_pylist() if t]


def _word_counts(batches):
    counts, size = Counter(), 0

    def part():
        return pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    for texts in _slices(batches):
        for text in texts:
            counts.update(_TOKEN.findall(text.lower()))
            size += len(text)
        if size > 64 << 20 or len(counts) > 300_000:
            yield part()
            counts.clear()
            size = 0
    yield part()


def common_words(docs: DataFrame, text: str, rarest: float = RAREST) -> list[str]:
    """The words and punctuation runs that make up at least the share ``rarest`` of all in ``docs``, sorted."""
    found = docs.select(text).mapInArrow(_word_counts, "word string, n bigint")
    counts = checkpointed(found.groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return sorted(counts.where(F.col("n") >= rarest * total).select("word").toArrow()["word"].to_pylist())


class Numbers(dict):
    """The number of each token, remembered; ``RARE`` for words without a vector."""

    def __init__(self, words: list[str]):
        self.known = {w: i for i, w in enumerate(words, MARKS)}

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = number = self.known.get(token.lower(), RARE)
        return number


def numbers_of(text: str | None, numbers: Numbers) -> np.ndarray:
    """Numbers of a text's words and punctuation runs; a word said again at once becomes ``AGAIN``.

    A run of capitals longer than one letter is followed by ``CAPITALS``.
    """
    tokens = _TOKEN.findall(text) if text else []
    if not tokens:
        return np.zeros(0, np.int64)
    found = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    again = np.zeros(len(found), bool)
    for back in (1, 2):  # a punctuation mark may stand between
        again[back:] |= (found[back:] == found[:-back]) & (found[back:] != RARE)
    capitals = np.fromiter((t.isupper() and len(t) > 1 for t in tokens), bool, len(tokens))
    found[again] = AGAIN
    return np.insert(found, np.flatnonzero(capitals) + 1, CAPITALS) if capitals.any() else found


def index_vectors(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ones of each number's index vector lie, and their signs."""
    draw = np.random.default_rng(11)
    return draw.integers(0, DIMENSIONS, (count, ONES)), draw.choice(np.array([-1, 1], np.int32), (count, ONES))


def _context_sums(words: list[str]):
    """Task function: the summed index vectors of each word's neighbours, as cells of a table."""

    def run(batches):
        count, numbers = MARKS + len(words), Numbers(words)
        places, signs = index_vectors(count)
        sums = np.zeros(count * DIMENSIONS, np.int32)
        for texts in _slices(batches):
            found = np.concatenate([np.append(numbers_of(t, numbers), -1) for t in ["", *texts]])  # -1 parts the texts
            for own, near in ((found[1:], found[:-1]), (found[:-1], found[1:])):
                own, near = own[both := (own >= 0) & (near >= 0)], near[both]
                for k in range(ONES):
                    np.add.at(sums, own * DIMENSIONS + places[near, k], signs[near, k])
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(sums[cells])], ["cell", "total"])

    return run


def word_vectors(docs: DataFrame, text: str, words: list[str]) -> np.ndarray:
    """A unit vector for each mark and each of ``words``, from their neighbours in all of ``docs``."""
    parts = docs.select(text).mapInArrow(_context_sums(words), "cell int, total int")
    cells = parts.groupBy("cell").agg(F.sum("total").cast("float").alias("total")).toArrow()
    sums = np.zeros((MARKS + len(words)) * DIMENSIONS, np.float32)
    sums[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    vectors = sums.reshape(-1, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: str | None, vectors: np.ndarray, numbers: Numbers) -> np.ndarray:
    """Mean word vector of a text, the shares of marked words, and the logarithm of its length."""
    found, counts = np.unique(numbers_of(text, numbers), return_counts=True)
    n, marks = max(counts.sum(), 1), np.zeros(MARKS)
    marks[found[found < MARKS]] = counts[found < MARKS]
    return np.concatenate([counts.astype(np.float32) @ vectors[found] / n, marks / n, [np.log1p(counts.sum()) / 10]])


@dataclass
class QualityModel:
    words: list[str]
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(_with_one((x - self.centre) / self.scale) @ self.first)
        return _with_one(hidden) @ self.second

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def fit_network(x: np.ndarray, y: np.ndarray, words: list[str], vectors: np.ndarray, rounds: int = 40) -> QualityModel:
    """A network trained with Adam on nine tenths of the rows; the rest set the temperature."""
    draw = np.random.default_rng(5)
    order = draw.permutation(len(x))
    held, used = order[: len(x) // 10], order[len(x) // 10 :]
    first, second = draw.normal(0, 0.2, (x.shape[1] + 1, HIDDEN)), draw.normal(0, 0.2, HIDDEN + 1)
    spread = x.std(0)
    spread[spread < 1e-6] = 1  # what no example shows shall not outweigh the rest
    model = QualityModel(words, vectors, x.mean(0), spread, first, second)
    layers = [model.first, model.second]
    means, squares, step = [0.0, 0.0], [0.0, 0.0], 0
    for _ in range(rounds):
        for rows in np.array_split(draw.permutation(used), max(1, len(used) // 256)):
            step += 1
            inputs = _with_one((x[rows] - model.centre) / model.scale)
            hidden = np.tanh(inputs @ model.first)
            error = 1 / (1 + np.exp(-np.clip(_with_one(hidden) @ model.second, -30, 30))) - y[rows]
            back = np.outer(error, model.second[:-1]) * (1 - hidden**2)
            for i, gradient in enumerate((inputs.T @ back / len(rows), _with_one(hidden).T @ error / len(rows))):
                means[i] = 0.9 * means[i] + 0.1 * gradient
                squares[i] = 0.999 * squares[i] + 0.001 * gradient**2
                pace = 0.005 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                layers[i] -= pace * means[i] / (np.sqrt(squares[i]) + 1e-8)
    if len(held):
        logits = model.logits(x[held])
        losses = {t: np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def _pooling(words: list[str], vectors: np.ndarray):
    def start():
        numbers = Numbers(words)
        return lambda texts: pa.array([pooled(t, vectors, numbers) for t in texts], pa.list_(pa.float64()))

    return by_text(start, "array<double>")


def fit(docs: DataFrame, text: str, examples: DataFrame, label: str, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Word vectors from all of ``docs``, the network from the labelled rows ``examples``.

    Rows with a null label or text are left out; at most about
    ``max_examples`` are used, drawn by a hash of the text.  Without examples
    of both labels every text scores near one half.
    """
    words = common_words(docs, text)
    vectors = word_vectors(docs, text, words)
    known = examples.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label")).dropna()
    share = min(1.0, max_examples / max(1, known.count()))
    drawn = known.where(F.expr(f"pmod(xxhash64(text), 1000000) < {share * 1e6}"))
    rows = drawn.select(_pooling(words, vectors)("text").alias("x"), "label").toPandas()  # a few numbers of a bounded sample
    blank = pooled(None, vectors, Numbers(words))
    x = np.array([*rows.x, blank, blank], float)
    return fit_network(x, np.array([*rows.label, 0.0, 1.0]), words, vectors)


def scorer(model: QualityModel):
    """Column function: a text column to the probability of label 1; null and empty texts get one too."""

    def start():
        numbers = Numbers(model.words)

        def scores(texts):
            x = np.array([pooled(t, model.vectors, numbers) for t in texts]).reshape(len(texts), -1)
            return pa.array(model.probabilities(x) if len(texts) else [], pa.float64())

        return scores

    return by_text(start, "double")
