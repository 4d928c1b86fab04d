"""Probability of texts under a subword vocabulary, summed over all segmentations.

A text is a row of words and an end.  The vocabulary has subword pieces with given scores,
and every word of the training texts as a piece of its own.  All ways to spell a word
with these pieces form a lattice; a forward recursion in log space adds up their
probabilities.  The share of different words among the training tokens is the chance
that a token is spelled from subword pieces.  All probabilities of texts sum to one at most.

Words are counted over the whole corpus in Spark.  The most frequent ones make up most of
every text.  They are at most FREQUENT by their definition, so tasks hold their scores,
and no frequent word is ever shuffled.  The other words of each text meet their scores in
a join.

Words end at ASCII white space, and A-Z count as a-z.  Null texts are empty: they have
an end only.  Without training texts every word is spelled from pieces.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from daytally.sources.tables import persist_table

#: A word is frequent if it makes up at least this part of all tokens.
FREQUENT = 65536
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
WORD_START, END = "▁", "</s>"
#: The end's entry among the words, which no word can equal.
END_WORD = " "
LOG10 = math.log(10)


def piece_scores(path: str) -> dict[str, float]:
    """Natural log probabilities of the pieces that lower-case words can hold, and of END.

    The file's scores are negative ranks.  By Zipf's law the piece of rank r has a weight
    of 1 / (r + 1).  The end ranks first, and bytes, which spell unknown letters, last.
    """
    model = SentencePieceProcessor(model_file=path)
    ranks = {END: 0.0}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        if not special and piece == piece.encode().lower().decode() and WORD_START not in piece[1:]:
            ranks[piece] = -model.get_score(i)
    last = max(r for r in ranks.values() if r < 1e9) + 1
    ranks |= {f"<0x{byte:02X}>": last for byte in range(256)}
    total = sum(1 / (r + 1) for r in ranks.values())
    return {piece: -math.log((r + 1) * total) for piece, r in ranks.items()}


class Lattice:
    """Log probabilities of words as rows of pieces."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores))

    def spelled(self, word: str) -> float:
        """The natural log of the summed probability of all segmentations of a word."""
        if word == END_WORD:
            return self.scores[END]
        text = WORD_START + word
        forward = [0.0]
        for end in range(1, len(text) + 1):
            paths = []
            for start in range(max(0, end - self.longest), end):
                score = self.scores.get(text[start:end])
                if score is not None:
                    paths.append(forward[start] + score)
            if text[end - 1] not in self.scores:
                letter = text[end - 1].encode()
                paths.append(forward[-1] + sum(self.scores[f"<0x{byte:02X}>"] for byte in letter))
            best = max(paths)
            forward.append(best + math.log(sum(math.exp(p - best) for p in paths)))
        return forward[-1]

    def score(self, word: str, count: int, tokens: int, words: int) -> float:
        """The log10 probability of a word seen ``count`` times among ``tokens``, of
        which ``words`` are different: as a piece of its own or as several."""
        spelled = self.spelled(word)
        if not tokens:
            return spelled / LOG10
        spelled += math.log(words / (tokens + words))
        if not count:
            return spelled / LOG10
        whole = math.log(count / (tokens + words))
        return (max(whole, spelled) + math.log1p(math.exp(-abs(whole - spelled)))) / LOG10


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_counts(docs: DataFrame, text_col: str, train: Column) -> DataFrame:
    """``word``, ``n`` (in training texts) and ``total``, over all texts, as a table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bool, Counter[bytes]] = {True: Counter(), False: Counter()}

        def flush() -> Iterator[pa.RecordBatch]:
            for learnt, counts in seen.items():
                numbers = pa.array(counts.values(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                     numbers if learnt else pa.array([0] * len(counts), pa.int64()), numbers],
                    ["word", "n", "total"])
                counts.clear()

        for batch in batches:
            for text, learnt in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = seen[learnt]
                counts.update(split_words(text))
                counts[END_WORD.encode()] += 1
                if len(counts) > COUNTED_WORDS:
                    yield from flush()
        yield from flush()

    parts = docs.select(text_col, F.coalesce(train, F.lit(True)).alias("_train")).mapInArrow(
        count, "word string, n long, total long"
    )
    return persist_table(docs.sparkSession, parts.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    ), "word-counts")


def score_texts(docs: DataFrame, scores: dict[str, float], train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens`` (words and the end), ``n_known`` (those
    among the training tokens), ``train_tokens``, ``base_score`` (the log10 probability by
    word counts plus one) and ``score`` (the log10 probability by the lattice).

    ``train`` tells which rows to learn from; null counts as true.  ``scores`` are natural
    log probabilities per piece, as from :func:`piece_scores`.
    """
    spark = docs.sparkSession
    counts = word_counts(docs, text_col, train)
    sizes = counts.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("total")).first()
    tokens, words, total = (int(value or 0) for value in sizes)
    shared = spark.sparkContext.broadcast(scores)
    is_frequent = F.col("total") * FREQUENT >= total

    def figures(word: str, n: int, lattice: Lattice) -> tuple[int, float, float]:
        """(1 if known, base score, score) of one token."""
        return int(n > 0), math.log10((n + 1) / (tokens + words + 1)), lattice.score(word, n, tokens, words)

    local = Lattice(scores)
    frequent = spark.sparkContext.broadcast({
        r["word"].encode(): figures(r["word"], r["n"], local) for r in counts.where(is_frequent).collect()
    })

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for batch in batches:
            found = [figures(w, n, lattice) for w, n in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            known, base, score = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(score, pa.float64())],
                ["word", "known", "base", "score"])

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the frequent words of each text, and its other words."""
        ready = frequent.value
        end = ready.get(END_WORD.encode())
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                found = Counter(split_words(text))
                size = found.total() + 1
                others = []
                known, base, score = end or (0, 0.0, 0.0)
                if end is None:
                    others.append((END_WORD.encode(), 1))
                for word, times in found.items():
                    own = ready.get(word)
                    if own is None:
                        others.append((word, times))
                    else:
                        known += times * own[0]
                        base += times * own[1]
                        score += times * own[2]
                rows.append((size, known, base, score, [w for w, _ in others], [t for _, t in others]))
            columns = zip(*rows, strict=True) if rows else [()] * 6
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            arrays[4] = arrays[4].cast(pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    names = ["id", "n_tokens", "known", "base", "score", "words", "times"]
    id_type = docs.schema[id_col].dataType.simpleString()
    # Rows are numbered once written, as ids may repeat.
    texts = persist_table(spark, docs.select(id_col, text_col).mapInArrow(
        score_frequent, f"id {id_type}, n_tokens long, known long, base double, score double, "
                        "words array<string>, times array<long>"
    ).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = counts.where(~is_frequent).select("word", "n").mapInArrow(
        score_words, "word string, known long, base double, score double")
    sums = texts.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select(
        "row", F.col("w.words").alias("word"), F.col("w.times").alias("times")
    ).join(rare, "word").groupBy("row").agg(*[
        F.sum(F.col("times") * F.col(c)).alias(f"rare_{c}") for c in ("known", "base", "score")
    ])
    both = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in ("known", "base", "score")}
    return texts.drop("words", "times").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", both["known"].alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        both["base"].alias("base_score"), both["score"].alias("score"),
    )
