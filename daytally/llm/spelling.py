"""Words that differ by one letter, grouped under their most frequent spelling.

Letters are hashed to a few symbols.  Two words that differ by one inserted, deleted or
replaced letter have reduced words that are equal or differ by one such edit too.  So
each reduced word is joined with the neighbourhood of all others: the reduced vocabulary
meets every word that one edit leads to.  Each edit is generated from one of its two
sides, which halves the rows: deletions from the longer word, replacements from the one
with the smaller symbol.  Meetings by chance are ruled out by a map of each word's
letters, and the rest is verified on the words themselves.

Reduced words are numbers (polynomials of their symbols), so a neighbourhood takes eight
bytes a member, also for words of many thousand letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.sources.tables import persist_table

#: Latin letters; of capitals only A-Z are lowered.
LETTERS = "a-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT, RATIO = 7, 2, 10
SYMBOLS = 8
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
#: Numbers computed at once.
CELLS = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit numbers
_INVERSE = pow(_BASE, -1, 1 << 64)


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n`` of all runs of at least so many letters; null texts have none."""
    run_of_letters = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            arrays = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(arrays, ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(run_of_letters.findall((text or "").encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0 ... base ** (count - 1), modulo 2 ** 64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def letter_codes(words: list[str]) -> np.ndarray:
    """The code points of words of one length, one row per word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return codes.reshape(len(words), -1).astype(np.uint64)


def odd_letters(codes: np.ndarray) -> np.ndarray:
    """Bit i tells whether a word's letters with the last six bits i are odd in number."""
    return np.bitwise_xor.reduce(np.uint64(1) << (codes & np.uint64(63)), axis=1)


def reduced_neighbours(codes: np.ndarray, symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words of one length: (numbers of their reduced words; rows, numbers of the
    reduced words one edit away).  Insertions, and replacements by a smaller symbol, are
    left to the other word."""
    length = codes.shape[1]
    # Mixed first, so that letters in a row spread over the symbols.
    letters = (codes * np.uint64(_BASE) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)
    power = _powers(_BASE, length)
    value = letters * power
    upto = np.cumsum(value, axis=1, dtype=np.uint64)
    own = upto[:, -1]
    rows, found = [], []
    # Without letter i the later ones move down.  In a run of one symbol only the last counts.
    deleted = upto - value + (own[:, None] - upto) * np.uint64(_INVERSE)
    last = np.ones_like(letters, dtype=bool)
    last[:, :-1] = letters[:, :-1] != letters[:, 1:]
    rows.append(np.nonzero(last)[0])
    found.append(deleted[last])
    for step in range(1, symbols):
        fits = letters + np.uint64(step) <= np.uint64(symbols)
        rows.append(np.nonzero(fits)[0])
        found.append((own[:, None] + np.uint64(step) * power)[fits])
    return own, np.concatenate(rows), np.concatenate(found)


def _keyed(words: DataFrame, neighbours: bool, symbols: int) -> DataFrame:
    """``key``, ``id`` and ``letters`` (their :func:`odd_letters`) of the reduced words,
    or of their neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(1).to_pylist()
            by_length: dict[int, list[int]] = {}
            for at, word in enumerate(words):
                by_length.setdefault(len(word), []).append(at)
            for length, places in by_length.items():
                size = max(1, CELLS // length)
                for low in range(0, len(places), size):
                    part = np.array(places[low : low + size])
                    codes = letter_codes([words[at] for at in part])
                    own, rows, keys = reduced_neighbours(codes, symbols)
                    if not neighbours:
                        rows, keys = np.arange(len(part)), own
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(part[rows])),
                         pa.array(odd_letters(codes)[rows].view(np.int64))],
                        ["key", "id", "letters"])

    return words.select("id", "word").mapInArrow(run, "key long, id long, letters long")


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``(id, near)``, both ways, for all words that differ by exactly one inserted,
    deleted or replaced letter.  ``words`` is a stored table of ``id`` and ``word``, each
    word once."""
    own = _keyed(words, False, symbols)
    other = own.unionByName(_keyed(words, True, symbols)).toDF("key", "near", "near_letters")
    # One edit changes the parity of two letters at most.  Equal reduced words meet twice.
    pairs = own.join(other, "key").where("id <> near and bit_count(letters ^ near_letters) <= 2").select(
        F.least("id", "near").alias("id"), F.greatest("id", "near").alias("near")
    ).distinct()
    texts = words.select("id", "word")
    verified = pairs.join(texts, "id").join(texts.toDF("near", "near_word"), "near").where(
        "levenshtein(word, near_word, 1) = 1"
    ).select("id", "near")
    return verified.unionByName(verified.select(F.col("near").alias("id"), F.col("id").alias("near")))


def group_spellings(counts: DataFrame, min_count: int = MIN_COUNT, ratio: int = RATIO, symbols: int = SYMBOLS) -> DataFrame:
    """Per word of ``counts`` (``word``, ``n``; each word once) with ``n`` of at least
    ``min_count``: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent near word (ties: the first in code-point order) if it is
    at least ``ratio`` times as frequent, else null.  ``root`` is where forms lead to from
    the word: itself without a form.  Null words, and an empty table, give no rows.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than the word")
    spark = counts.sparkSession
    words = persist_table(spark, counts.where((F.col("n") >= min_count) & (F.col("word") != "")).select(
        F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = near_words(words, symbols).join(words.select(F.col("id").alias("near"), F.col("word").alias("w"), F.col("n").alias("m")), "near")
    best = near.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "w")).alias("best"))
    fits = -F.col("best.m") >= ratio * F.col("n")
    formed = persist_table(spark, words.join(best, "id", "left").select(
        "word", F.when(fits, F.col("best.w")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.m")).alias("form_n")), "forms")
    # Each step is at least ``ratio`` times as frequent, so ways are short; each round
    # doubles the steps taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.toDF("root", "next")
        roots = persist_table(spark, roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = roots.where("moved").limit(1).count()
        roots = roots.drop("moved")
        if not moved:
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
