"""Lattice probabilities against an enumeration of all segmentations."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daytally.llm.lattice_lm import END, Lattice, piece_scores, score_texts

PIECES = {"▁": 0.05, "a": 0.1, "b": 0.1, "ab": 0.2, "▁a": 0.15, "▁ab": 0.05, "ba": 0.1, END: 0.1}
PIECES |= {f"<0x{byte:02X}>": 0.15 / 256 for byte in range(256)}
SCORES = {piece: math.log(p) for piece, p in PIECES.items()}
SCHEMA = "doc_id long, text string, score string"


def enumerated(text: str) -> float:
    """The summed probability of all ways to cut a text into pieces."""
    if not text:
        return 1.0
    total = sum(PIECES[text[:k]] * enumerated(text[k:]) for k in range(1, len(text) + 1) if text[:k] in PIECES)
    if text[0] not in PIECES:
        total += math.prod(PIECES[f"<0x{byte:02X}>"] for byte in text[0].encode()) * enumerated(text[1:])
    return total


@pytest.mark.parametrize("word", ["a", "abab", "bbaabba", "aéb", "汉a"])
def test_recursion_sums_over_all_segmentations(word):
    assert math.exp(Lattice(SCORES).spelled(word)) == pytest.approx(enumerated("▁" + word))


def test_documents_match_plain_python(spark):
    long = "ab ba " * 3000
    texts = ["ab ba ab", "AB\tab\n", None, "", " \r\n", "a b ab", "zz ba", long, "ab " + "b" * 3000, "ab ba ab", "never seen"]
    rows = [(i if i != 9 else 0, t, "own") for i, t in enumerate(texts)]  # one id twice
    learnt = F.coalesce("text", F.lit("")) != "never seen"
    got = score_texts(spark.createDataFrame(rows, SCHEMA), SCORES, learnt).collect()

    tokens = [[*((t or "").encode().lower().split()), b" "] for t in texts]
    counts = Counter(w for words in tokens[:-1] for w in words)
    n, v = counts.total(), len(counts)

    def probability(word: bytes) -> float:
        spelled = PIECES[END] if word == b" " else math.exp(Lattice(SCORES).spelled(word.decode()))
        return counts[word] / (n + v) + v / (n + v) * spelled

    want = [(row[0], len(words), sum(w in counts for w in words), n,
             sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words),
             sum(math.log10(probability(w)) for w in words)) for row, words in zip(rows, tokens, strict=True)]
    assert len(got) == len(want)
    for g, w in zip(sorted(map(tuple, got)), sorted(want), strict=True):
        assert g == pytest.approx(w)


def test_without_training_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert score_texts(empty, SCORES, F.lit(True)).count() == 0
    row = score_texts(spark.createDataFrame([(1, "ab", "")], SCHEMA), SCORES, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0.0)
    assert row.score == pytest.approx(math.log10(enumerated("▁ab") * PIECES[END]))


def test_scores_of_the_vocabulary_file_sum_to_one():
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    assert scores["▁t"] > scores["▁the"] > scores["q"]
