"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence is its own shape (symbols, capitals,
repeated words, repeated lines) and that of the lines before and after it; the
chain adds how labels follow each other.  The forward-backward marginals,
weighted by line length, make the document's quality, and a one-variable
logistic curve turns that into a probability.

Training needs document labels only.  All lines first take the label of their
document; then lines of bad documents that look good by themselves are relabelled,
because a bad document often opens with a clean line.

A null or empty text is one empty line and gets the score of such a line.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.columns import chunks, held_out, with_text_columns

SAMPLE_DOCUMENTS = 4000
SAMPLE_MAX_CHARS = 20_000

_UPPER, _LOWER, _DIGIT, _SPACE, _STOP, _SYMBOL = range(6)


def _character_classes() -> np.ndarray:
    """The class of each character of the basic plane; later ones count as letters."""
    out = np.full(0x10000, _LOWER, dtype=np.uint8)
    for code in range(0x10000):
        kind = unicodedata.category(chr(code))
        if kind in ("Lu", "Lt"):
            out[code] = _UPPER
        elif kind[0] == "N":
            out[code] = _DIGIT
        elif kind[0] in "ZC":
            out[code] = _SPACE
        elif chr(code) in ".,;:?'\"()-":
            out[code] = _STOP
        elif kind[0] in "PS":
            out[code] = _SYMBOL
    return out


_CLASSES: list[np.ndarray] = []


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features per line, characters per line, lines per text)."""
    if not _CLASSES:
        _CLASSES.append(_character_classes())
    split = [text.split("\n") for text in texts]
    per_text = np.array([len(lines) for lines in split])
    lines = [line for lines in split for line in lines]
    lengths = np.array([len(line) for line in lines])
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    owner = np.repeat(np.arange(len(lines), dtype=np.int64) * 6, lengths)
    owner += _CLASSES[0][np.minimum(codes, 0xFFFF)]
    counts = np.bincount(owner, minlength=6 * len(lines)).reshape(-1, 6).astype(np.float32)

    words = np.empty((len(lines), 2), dtype=np.float32)
    repeated = np.zeros(len(lines), dtype=np.float32)
    at = 0
    for own in split:
        seen: set[str] = set()
        for line in own:
            tokens = line.split()
            words[at] = len(tokens), len(set(tokens))
            if tokens:
                repeated[at] = line in seen
                seen.add(line)
            at += 1

    size = np.maximum(lengths, 1)
    letters = np.maximum(counts[:, _UPPER] + counts[:, _LOWER], 1)
    n_words = np.maximum(words[:, 0], 1)
    symbols = counts[:, _SYMBOL] / n_words
    distinct = np.where(words[:, 0] > 0, words[:, 1] / n_words, 1.0)
    own = np.stack([
        np.log1p(words[:, 0]) / 5,
        words[:, 0] == 0,
        counts[:, _UPPER] / letters,
        counts[:, _UPPER] > 0.5 * letters,
        np.minimum(counts[:, _DIGIT] / size, 1),
        np.minimum(symbols, 2),
        symbols > 0.3,
        1 - distinct,
        (distinct < 0.6) * (words[:, 0] > 5),
        (distinct < 0.3) * (words[:, 0] > 5),
        repeated,
        np.minimum(size / n_words / 20, 2),
    ], axis=1).astype(np.float32)
    first = np.cumsum(per_text) - per_text
    last = np.cumsum(per_text) - 1
    before = np.vstack([own[:1], own[:-1]])
    after = np.vstack([own[1:], own[-1:]])
    before[first] = 0
    after[last] = 0
    edge = np.zeros((len(lines), 3), dtype=np.float32)
    edge[:, 0] = 1
    edge[first, 1] = 1
    edge[last, 2] = 1
    return np.hstack([own, before, after, edge]), lengths, per_text


class _Chains:
    """Lines of many texts, ordered so that one step handles line t of all texts
    that have one."""

    def __init__(self, per_text: np.ndarray):
        starts = np.cumsum(per_text) - per_text
        by_size = np.argsort(-per_text, kind="stable")
        sizes = per_text[by_size]
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), side="left")
        self.steps = [starts[by_size[:n]] + t for t, n in enumerate(active)]
        inner = np.ones(int(per_text.sum()), dtype=bool)
        inner[starts + per_text - 1] = False
        self.pairs = np.flatnonzero(inner)

    def messages(self, own: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of good that reach each line from the left (with its own
        evidence) and from the right (without it)."""
        left, right = own.copy(), np.zeros_like(own)
        for at in self.steps[1:]:
            x = left[at - 1]
            left[at] += np.logaddexp(x + move[1, 1], move[0, 1]) - np.logaddexp(x + move[1, 0], move[0, 0])
        for at in reversed(self.steps[1:]):
            x = own[at] + right[at]
            right[at - 1] = np.logaddexp(x + move[1, 1], move[1, 0]) - np.logaddexp(x + move[0, 1], move[0, 0])
        return left, right


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class LineModel:
    """weights: evidence for good per feature; move[i, j]: score of label j after i
    (0 bad, 1 good); curve: slope and offset from quality to probability."""

    weights: np.ndarray
    move: np.ndarray
    curve: tuple[float, float]

    def quality(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean probability that a line is good, per text."""
        features, lengths, per_text = line_features(texts)
        left, right = _Chains(per_text).messages(features @ self.weights, self.move)
        weight = lengths + 1.0
        starts = np.cumsum(per_text) - per_text
        return np.add.reduceat(_sigmoid(left + right) * weight, starts) / np.add.reduceat(weight, starts)

    def score(self, texts: list[str]) -> np.ndarray:
        return _sigmoid(self.curve[0] * (self.quality(texts) - 0.5) + self.curve[1])


def _ascend(gradient, x: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam on a concave objective."""
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for k in range(1, steps + 1):
        g = gradient(x)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        x = x + rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return x


def train(texts: list[str], good: list[int], steps: int = 150) -> LineModel:
    """Fits the field and the curve to texts with document labels (1 good, 0 bad).
    Without both labels there is nothing to tell apart: the model then gives every
    text the share of good labels (or 1 if there are none)."""
    labels = np.array(good, dtype=np.float64)
    if len(set(good)) < 2:
        share = float(labels.mean()) if len(labels) else 1.0
        offset = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return LineModel(np.zeros(39, dtype=np.float32), np.zeros((2, 2)), (0.0, offset))
    features, _, per_text = line_features(texts)
    features = features.astype(np.float64)
    document = np.repeat(labels, per_text)
    decay, n = 1e-4, len(document)

    def alone(w):
        return features.T @ (y - _sigmoid(features @ w)) / n - decay * w

    y = document
    weights = _ascend(alone, np.zeros(features.shape[1]), steps, 0.1)
    y = np.where((document == 0) & (features @ weights > 2), 1.0, document)

    chains = _Chains(per_text)
    here = chains.pairs
    seen = np.array([[np.sum((y[here] == i) & (y[here + 1] == j)) for j in (0, 1)] for i in (0, 1)])

    def chained(x):
        w, move = x[:-4], x[-4:].reshape(2, 2)
        own = features @ w
        left, right = chains.messages(own, move)
        ahead = own[here + 1] + right[here + 1]
        scores = np.stack([move[i, j] + i * left[here] + j * ahead for i in (0, 1) for j in (0, 1)])
        scores = np.exp(scores - scores.max(axis=0, initial=-np.inf))
        expected = (scores / scores.sum(axis=0)).sum(axis=1)
        slope = np.concatenate([features.T @ (y - _sigmoid(left + right)), seen.ravel() - expected])
        return slope / n - decay * x

    fitted = _ascend(chained, np.concatenate([weights, np.zeros(4)]), steps, 0.05)
    model = LineModel(fitted[:-4].astype(np.float32), fitted[-4:].reshape(2, 2), (1.0, 0.0))
    quality = np.concatenate([model.quality(part) for part in chunks(texts)])
    x = np.stack([quality - 0.5, np.ones_like(quality)])
    curve = _ascend(lambda c: x @ (labels - _sigmoid(c @ x)) / len(labels) - 1e-4 * c, np.array([5.0, 0.0]), 600, 0.1)
    return LineModel(model.weights, model.move, (max(float(curve[0]), 0.0), float(curve[1])))


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, max_chars: int = SAMPLE_MAX_CHARS
) -> LineModel:
    """Trains on at most ``sample`` labelled documents outside the held-out quarter,
    picked by a hash of their id, of at most ``max_chars`` characters each."""
    picked = (
        labels.where(~held_out() & F.col("quality").isNotNull())
        .select("doc_id", F.col("quality").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample)
    )
    rows = (
        docs.where(F.length("text") <= max_chars).select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")  # at most `sample` ids
        .orderBy("doc_id", "text", "good").limit(sample).collect()
    )
    return train([r.text for r in rows], [int(r.good) for r in rows])


def score_quality(docs: DataFrame, model: LineModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 if
    the score reaches ``threshold``); columns of these names are replaced."""

    def compute(texts):
        parts = [model.score(part) for part in chunks(texts)]
        return [np.concatenate(parts).astype(np.float64) if parts else []]

    scored = with_text_columns(docs, "text", compute, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
