"""Language identification by interpolated Kneser-Ney character models.

One model per language, of up to four characters.  All n-grams live in sorted
arrays of 64-bit hashes, found by binary search.  For the longest n-grams seen in
any language one joint array holds the log probability in every language, so most
characters take a single search; the rest fall back through the shorter orders.

The language with the lowest cross-entropy per character wins.  A text is marked
as rejected when even that is higher than texts of the language normally have.

Letters are lower-cased; each run of other characters counts as one space.  Null
texts and texts without a letter get the language ``und``, score 0, and are
rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.columns import chunks, held_out, with_text_columns

ORDER = 4
SAMPLE_PER_LANGUAGE = 400
SAMPLE_MAX_CHARS = 20_000
UNKNOWN = "und"

_OTHER = re.compile(r"[\W\d_]+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash(grams: np.ndarray) -> np.ndarray:
    """One 64-bit hash per row of character codes."""
    out = np.full(len(grams), grams.shape[1], dtype=np.uint64)
    for k in range(grams.shape[1]):
        out = (out ^ grams[:, k]) * _MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, found) of ``wanted`` in the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _grams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """(codes of the n-gram that ends at each character, characters per text)."""
    plain = [" " * (order - 1) + _OTHER.sub(" ", text.lower()).strip() for text in texts]
    lengths = np.array([len(p) - order + 1 for p in plain])
    codes = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if len(codes) < order:
        return np.zeros((0, order), dtype=np.uint64), lengths
    windows = np.lib.stride_tricks.sliding_window_view(codes, order)
    starts = np.cumsum(lengths + order - 1) - (lengths + order - 1)
    inside = np.ones(len(windows), dtype=bool)
    for k in range(order - 1):  # windows that would reach into the next text
        cut = starts[1:] - 1 - k
        inside[cut] = False
    return windows[inside].astype(np.uint64), lengths


@dataclass(frozen=True)
class CharacterModel:
    """Per order n, from 1: sorted n-gram hashes with their discounted shares, and
    sorted context hashes with the weight left for the next shorter order."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float

    @staticmethod
    def fit(grams: np.ndarray, alphabet: int) -> CharacterModel:
        """The longest order uses counts; shorter ones count distinct left neighbours."""
        order = grams.shape[1]
        unique, counts = np.unique(grams, axis=0, return_counts=True)
        found, contexts = [], []
        for _ in range(order):
            once, twice = np.sum(counts == 1), np.sum(counts == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context, owner = np.unique(_hash(unique[:, :-1]), return_inverse=True)
            total = np.bincount(owner, counts)
            left = discount * np.bincount(owner) / total
            keys = _hash(unique)
            by_key = np.argsort(keys)
            found.append((keys[by_key], ((counts - discount) / total[owner])[by_key]))
            contexts.append((context, left))
            unique, counts = np.unique(unique[:, 1:], axis=0, return_counts=True)
        return CharacterModel(found[::-1], contexts[::-1], 1 / (alphabet + 1))

    def probability(self, grams: np.ndarray) -> np.ndarray:
        out = np.full(len(grams), self.floor)
        for n in range(1, grams.shape[1] + 1):
            own = grams[:, -n:]
            at, known = _find(self.contexts[n - 1][0], _hash(own[:, :-1]))
            out *= np.where(known, self.contexts[n - 1][1][at], 1.0)
            at, known = _find(self.grams[n - 1][0], _hash(own))
            out += np.where(known, self.grams[n - 1][1][at], 0.0)
        return out


@dataclass(frozen=True)
class LanguageModel:
    """keys, logs: the joint array of known n-grams and their log probability per
    language; limits: the highest normal cross-entropy; sharpness: how fast the
    probability of a language falls with its cross-entropy."""

    languages: list[str]
    models: list[CharacterModel]
    keys: np.ndarray
    logs: np.ndarray
    limits: np.ndarray
    sharpness: float

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character, one row per text and one column per language.
        Every text needs a letter."""
        grams, lengths = _grams(texts, ORDER)
        at, known = _find(self.keys, _hash(grams))
        logs = self.logs[at]
        if not known.all():
            rare = grams[~known]
            logs[~known] = np.stack([np.log(m.probability(rare)) for m in self.models], axis=1)
        sums = np.add.reduceat(logs, np.cumsum(lengths) - lengths, axis=0, dtype=np.float64)
        return -sums / lengths[:, None]

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], list[float], list[bool]]:
        names: list[str] = []
        scores: list[float] = []
        rejected: list[bool] = []
        for part in chunks(list(texts)):
            lettered = np.array([any(map(str.isalpha, text)) for text in part])
            if not self.languages:
                lettered[:] = False
            best, score, odd = np.zeros(len(part), dtype=int), np.zeros(len(part)), np.ones(len(part), dtype=bool)
            if lettered.any():
                entropy = self.entropies([text for text, ok in zip(part, lettered, strict=True) if ok])
                choice = entropy.argmin(axis=1)
                lowest = entropy.min(axis=1)
                best[lettered] = choice
                score[lettered] = 1 / np.exp(-self.sharpness * (entropy - lowest[:, None])).sum(axis=1)
                odd[lettered] = lowest > self.limits[choice]
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
            scores += score.tolist()
            rejected += odd.tolist()
        return names, scores, rejected


def train(samples: dict[str, list[str]]) -> LanguageModel:
    """Fits the models to texts per language.  Every fifth text is kept back to
    set the limits and the sharpness."""
    languages = sorted(samples)
    fitted = {name: [t for i, t in enumerate(samples[name]) if i % 5 or len(samples[name]) < 5] for name in languages}
    grams = [_grams(fitted[name], ORDER)[0] for name in languages]
    if not languages:
        return LanguageModel([], [], np.zeros(0, np.uint64), np.zeros((0, 0)), np.zeros(0), 1.0)
    alphabet = len(np.unique(np.concatenate([g[:, -1] for g in grams])))
    models = [CharacterModel.fit(g, alphabet) for g in grams]
    known = np.unique(np.concatenate([np.unique(g, axis=0) for g in grams]), axis=0)
    keys = _hash(known)
    by_key = np.argsort(keys)
    logs = np.stack([np.log(m.probability(known)) for m in models], axis=1)
    model = LanguageModel(languages, models, keys[by_key], logs[by_key].astype(np.float32), np.full(len(languages), np.inf), 1.0)

    limits, gaps, right = [], [], []
    for k, name in enumerate(languages):
        entropy = model.entropies(samples[name][::5])
        limits.append(entropy[:, k].mean() + 6 * entropy[:, k].std() + 0.1)
        gaps.append(entropy - entropy.min(axis=1, keepdims=True))
        right += [k] * len(entropy)
    gap = np.concatenate(gaps)
    rows = np.arange(len(gap))
    losses = {s: -np.mean(-s * gap[rows, right] - np.log(np.exp(-s * gap).sum(axis=1))) for s in (1, 2, 4, 8, 16, 32)}
    return LanguageModel(languages, models, model.keys, model.logs, np.array(limits), float(min(losses, key=losses.get)))


def fit_languages(
    docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, max_chars: int = SAMPLE_MAX_CHARS
) -> LanguageModel:
    """Trains on at most ``per_language`` documents of each language outside the
    held-out quarter, picked by a hash of their id, of at most ``max_chars``
    characters each.  Texts without a letter teach nothing and are left out."""
    usable = docs.where(
        ~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= max_chars)
    )
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language).select("doc_id", "lang")
    )
    rows = (
        usable.select("doc_id", "lang", "text")
        .join(F.broadcast(picked.distinct()), ["doc_id", "lang"])  # per_language ids per language
        .orderBy("lang", "doc_id", "text").collect()
    )
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.text)
    return train(samples)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (probability of that language) and
    ``rejected``; columns of these names are replaced."""
    return with_text_columns(docs, "text", model.predict, "lang_pred string, score double, rejected boolean")
