"""Benchmark passages in documents, found with an Aho-Corasick automaton.

Texts are compared as words: runs of ASCII letters and digits and of any
non-ASCII characters, with A-Z lower-cased.  Each window of ten consecutive words
of a benchmark item is one pattern; a shorter item is a single pattern.  One pass
over the normalised text finds every occurrence, and the hits are reported as word
counts and as character ranges of the original text.

Null texts and texts without words have no hits; items without words match
nothing.  An item that is listed twice counts once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from functools import partial, reduce
from urllib.parse import unquote

import ahocorasick
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.columns import with_text_columns
from daytally.llm.files import open_seekable
from daytally.sources.tables import persist_table

WINDOW = 10
#: Most benchmark characters that go into one automaton (some 100 bytes of memory each).
BLOCK_CHARS = 4_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_KEEP = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)
_WORD_ANY_CASE = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = "n_words long, items array<string>, spans array<struct<first:long,last:long,start:long,end:long>>"


def _words(text: str) -> list[bytes]:
    """The normalised words, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_KEEP).split()


def _joined(words: list[bytes]) -> str:
    """Words between single spaces, one character per byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


class Passages:
    """The automaton over all windows of the given (id, text) items."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        owners: dict[str, set[str]] = defaultdict(set)
        for name, text in items:
            words = _words(text or "")
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners[_joined(words[k : k + window])].add(name)
        self.automaton = ahocorasick.Automaton()
        for passage, names in owners.items():
            self.automaton.add_word(passage, (passage.count(" ") - 1, tuple(names)))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def find(self, text: str | None) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
        """(words, items found, merged ranges: first and last word, start and end
        character of the original text)."""
        words = _words(text or "")
        if self.empty or not words:
            return len(words), [], []
        plain = _joined(words)
        found = list(self.automaton.iter(plain))
        if not found:
            return len(words), [], []
        spaces = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), dtype=np.uint8) == 32)
        lasts = np.searchsorted(spaces, [end for end, _ in found]) - 1
        items: set[str] = set()
        ranges: list[list[int]] = []
        for first, last, names in sorted(
            (int(last) - size + 1, int(last), names) for last, (_, (size, names)) in zip(lasts, found, strict=True)
        ):
            items.update(names)
            if ranges and first <= ranges[-1][1] + 1:
                ranges[-1][1] = max(ranges[-1][1], last)
            else:
                ranges.append([first, last])
        places = [m.span() for m in _WORD_ANY_CASE.finditer(text)]
        return len(words), sorted(items), [(a, b, places[a][0], places[b][1]) for a, b in ranges]


def _stored_items(file: str) -> list[tuple[str, str]]:
    with open_seekable(file) as stored:
        return [(row["item_id"] or "", row["text"]) for row in pq.read_table(stored).to_pylist()]


def _scan(docs: DataFrame, load: Callable[[], list[tuple[str, str]]], window: int) -> DataFrame:
    built: list[Passages] = []

    def compute(texts):
        if not built:  # once per task; the items are smaller than the automaton
            built.append(Passages(load(), window))
        found = [built[0].find(text) for text in texts]
        return [
            [n for n, _, _ in found],
            [names for _, names, _ in found],
            [[dict(zip(("first", "last", "start", "end"), s, strict=True)) for s in spans] for _, _, spans in found],
        ]

    return with_text_columns(docs, "text", compute, HITS)


def _merge(spans):
    """Sorted ranges with overlapping and adjoining ones joined."""
    def add(done, span):
        last = F.element_at(done, -1)
        joins = (F.size(done) > 0) & (span["first"] <= F.try_element_at(done, F.lit(-1))["last"] + 1)
        longer = F.struct(
            last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"),
            last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"),
        )
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span))
        )

    kind = "array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"
    return F.aggregate(F.array_sort(spans), F.array().cast(kind), add)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``docs`` with ``n_words``, ``items`` (sorted ids of the items found, as
    strings) and ``spans`` (merged ranges of hit words and their characters);
    columns of these names are replaced.

    Up to ``block_chars`` characters of benchmark go to the tasks as they are.  A larger
    one is stored in blocks of about that size, one file each, which the tasks read; every
    block scans all documents, and the hits are merged by document row.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size <= block_chars:
        known = [(r.item_id or "", r.text) for r in items.collect()]
        return _scan(docs, lambda: known, window)

    blocks = persist_table(spark, items.repartition(size // block_chars + 1, "item_id", "text"), "benchmark").inputFiles()
    row = "_row"
    while row in docs.columns:
        row += "_"
    # Stored, so that every scan sees the same row numbers.
    numbered = persist_table(spark, docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    scans = [_scan(numbered.select(row, "text"), partial(_stored_items, unquote(file)), window).drop("text") for file in blocks]
    merged = reduce(DataFrame.unionByName, scans).groupBy(row).agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        _merge(F.flatten(F.collect_list("spans"))).alias("spans"))
    others = numbered.drop(*merged.columns[1:])
    return others.join(merged, row).drop(row)


def hit_words(spans="spans"):
    """Number of words inside the ranges."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
