"""Spelling groups against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from daytally.llm.spelling import count_words, group_spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    forms = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in forms.items()}

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("aabcé") for _ in range(rng.randint(1, 6))) for _ in range(300)}
    counts = {w: rng.choice([2, 3, 20, 200, 2000]) for w in words}
    counts |= {"aaaaaaaaaaaaaaa": 2, "aaaaaaaaaaaaaaaa": 20, "b" * 5000: 2, "b" * 4999 + "c": 30, "b" * 5001: 30}
    for symbols in (2, 8):
        got = group_spellings(spark.createDataFrame([*counts.items(), ("once", 1), (None, 9)], "word string, n long"), symbols=symbols)
        assert {tuple(r) for r in got.collect()} == grouped(counts)
        assert got.count() == len(counts)


def test_roots_follow_forms_to_the_last(spark):
    chain = {"abcdefg": 2, "abcdefx": 20, "abcdeyx": 200, "abcdzyx": 2000, "abcwzyx": 20000}
    got = group_spellings(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()
    assert {r.root for r in got} == {"abcwzyx"}
    assert group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = [None, "", "short", "Abcdefg abcdefg,ÀBCDEFG x1abcdefgh", "éèàüöäß汉abcdefg_" * 3]
    got = count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()
    assert Counter({r.word: r.n for r in got}) == Counter(
        {"abcdefg": 5, "Àbcdefg": 1, "abcdefgh": 1, "éèàüöäß": 3})
