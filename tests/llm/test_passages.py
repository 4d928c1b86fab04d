"""Benchmark passages against a plain search, for one block of items and for many."""

from __future__ import annotations

import random
import re

from daytally.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words = _words(text)
    hit, found = set(), set()
    for name, item in items:
        theirs = _words(item)
        size = min(10, len(theirs))
        for k in range(len(theirs) - size + 1 if size else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == theirs[k : k + size]:
                    hit.update(range(i, i + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_hits_equal_a_plain_search_also_for_repeated_rows_and_many_blocks(spark):
    rng = random.Random(8)
    def make(n):
        return " ".join(rng.choice(["Sun", "río", "b2", "x", "-", "汉字", "c_d"]) for _ in range(n))
    items = [(k, make(rng.choice([4, 14, 40]))) for k in range(25)] + [(30, None), (31, "--"), (3, make(12))]
    texts = [make(60) + " " + rng.choice(items[:25])[1].upper() + "\n" + make(rng.randrange(50)) for _ in range(40)] + [None, "", "--"]
    # The last rows repeat ids of the first; one column has a name that the operator might use.
    rows = [(k % 38, text, k, f"r{k}") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long, _row string")
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (10**6, 300):
        found = decontamination.find_passages(docs, table, block_chars=block_chars)
        assert found.columns == [*docs.columns, "n_words", "items", "spans"]
        got = {r.place: (r.doc_id, r._row, r.n_words, r.hit, r["items"]) for r in found.withColumn(
            "hit", decontamination.hit_words()).collect()}
        assert got == {k: (name, tag, *_expected(text, items)) for name, text, k, tag in rows}
