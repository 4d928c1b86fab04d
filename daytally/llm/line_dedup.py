"""Lines that repeat an earlier line, by an exact set-similarity join in built-in
functions only.

A line is the set of its words.  It is removed if an earlier line (by document, then
position) shares at least 80% of the words of both.  Lines without a word stay.

Some scripts put no spaces between words.  There each ideograph is a word.  Kana, Thai,
Lao, Tibetan, Burmese and Khmer have so few letters that long lines share nearly all of
them, so each letter counts together with the two that follow.

Lines with equal sets are one class, represented by its first line.  Sets too small to
be similar to any other are settled by that.  Each other class lists
its words by rarity, as counted over the whole corpus.  Two similar sets then share a
word in their prefixes, which are short.  Position, length and a 64-bit parity map of
each set rule out nearly all chance meetings before any text is fetched; the rest is
verified on all words.  First every class is compared with one that is the earliest of
some of its prefix words, which settles the large groups of variants; only classes that
are still open meet all earlier ones.

Null texts have no lines to remove, and stay null.  ``doc_id`` must be unique.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.sources.tables import TemporaryTables, persist_table, temporary_tables

PERCENT = 80
#: Words are counted in this many groups by hash, so that the counts have a fixed size.
#: A rare word in the group of a frequent one counts as frequent, which costs little.
COUNTED_GROUPS = 262144

_IDEOGRAPHS = r"[\u3005-\u3007\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
_LETTERS = r"[\u0E01-\u0E4E\u0E81-\u0EDF\u0F00-\u0FBC\u1000-\u109F\u1780-\u17DD\u3041-\u309F\u30A1-\u30FF\uFF66-\uFF9F]"
#: A word of a script without spaces.
_UNSPACED = f"{_IDEOGRAPHS}|{_LETTERS}(?=({_LETTERS}{{0,2}}))"

#: The different words of a line, as hashes.
_SET = "array_remove(array_distinct(transform(split(line_text, ' '), word -> xxhash64(word))), xxhash64(''))"
#: Bit i tells whether the number of words with the last six bits i is odd.  Two sets
#: differ in at least as many words as their maps differ in bits.
_PARITY = "aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(1L, cast(word & 63 as int)))"
#: Prefix words are stored in 41 bits; a chance match only adds a pair to verify.
_SHORT = 22


def _spaced(text: str) -> Column:
    """The text with every white space but line breaks as a space, and with spaces
    around the words of scripts that have none."""
    ascii_only = F.octet_length(text) == F.length(text)
    plain = F.when(ascii_only, F.col(text)).otherwise(F.regexp_replace(text, _UNSPACED, " $0$1 "))
    for space in "\t\x0b\x0c\r":
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    return plain


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and ``line_text``."""
    return docs.select("doc_id", F.posexplode(F.split(_spaced("text"), "\n")).alias("line", "line_text"))


def word_frequencies(docs: DataFrame) -> list[int]:
    """How often the words of each group occur in all documents, as a power of two.
    Any fixed order of words gives right results; this one keeps prefixes selective."""
    text = F.replace(_spaced("text"), F.lit("\n"), F.lit(" "))
    words = docs.select(F.explode(F.split(text, " ")).alias("word"))
    group = F.xxhash64("word").bitwiseAND(COUNTED_GROUPS - 1).alias("at")
    powers = [0] * COUNTED_GROUPS
    for at, power in words.groupBy(group).agg(F.floor(F.log2(F.count("*")))).collect():
        powers[at] = power
    return powers


def _similar(docs: DataFrame, pairs: DataFrame, percent: int, keep: TemporaryTables) -> DataFrame:
    """``(doc_id, line)`` of pairs whose word sets are similar enough, stored by ``keep``."""
    pairs = keep(pairs.distinct(), "line-pairs")
    # Stored, so that the planner knows their size and can leave the texts where they are.
    involved = keep(pairs.select("doc_id", "line").unionByName(
        pairs.select(F.col("to_doc_id").alias("doc_id"), F.col("to_line").alias("line"))
    ).distinct(), "paired-lines")
    words = _lines(docs).join(involved, ["doc_id", "line"], "left_semi").select("doc_id", "line", F.expr(_SET).alias("a"))
    sets = keep(words, "compared-lines")
    others = sets.toDF("to_doc_id", "to_line", "b")
    # Twice as many bits rule out nearly all pairs of long lines that met by chance, before
    # any set is moved.
    maps = keep(sets.select("doc_id", "line", F.size("a").alias("n"), *[
        F.expr(f"aggregate(filter(a, word -> (word & 64) = {bit}), 0L, (bits, word) -> bits ^ shiftleft(1L, cast(word & 63 as int)))"
               ).alias(name) for name, bit in (("low", 0), ("high", 64))]), "compared-maps")
    pairs = keep(pairs.join(maps, ["doc_id", "line"]).join(
        maps.toDF("to_doc_id", "to_line", "to_n", "to_low", "to_high"), ["to_doc_id", "to_line"]
    ).where(f"(100 + {percent}) * (bit_count(low ^ to_low) + bit_count(high ^ to_high)) <= (100 - {percent}) * (n + to_n)"
            ).select("doc_id", "line", "to_doc_id", "to_line"), "close-pairs")
    shared = F.size(F.array_intersect("a", "b"))
    similar = pairs.join(sets, ["doc_id", "line"]).join(others, ["to_doc_id", "to_line"]).where(
        100 * shared >= percent * (F.size("a") + F.size("b") - shared)
    )
    return keep(similar.select("doc_id", "line").distinct(), "similar-lines")


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, line)`` of all lines to remove, as a stored table."""
    with temporary_tables(docs.sparkSession) as keep:
        return persist_table(docs.sparkSession, _repeated(docs, percent, keep), "removed-lines")


def _repeated(docs: DataFrame, percent: int, keep: TemporaryTables) -> DataFrame:
    spark = docs.sparkSession
    # A word is a number: 6 bits for its frequency, then 57 bits of its hash.
    powers = f"cast(split('{','.join(map(str, word_frequencies(docs)))}', ',') as array<bigint>)"
    number = f"shiftleft(get({powers}, cast(word & {COUNTED_GROUPS - 1} as int)), 57) | (word & {2**57 - 1}L)"
    prefix = f"slice(words, 1, size(words) - cast(ceil(size(words) * {percent} / 100) as int) + 1)"
    # Filtered only when read again, so that the sets are not built a second time for it.
    lines = keep(_lines(docs).withColumn(
        "words", F.sort_array(F.expr(f"transform({_SET}, word -> {number})"))
    ).select(
        "doc_id", "line", F.size("words").alias("n"), F.expr(_PARITY).alias("bits"),
        F.xxhash64("words").alias("key"), F.xxhash64(F.lit(1), "words").alias("key2"),
        F.expr(f"transform({prefix}, word -> shiftright(word, {_SHORT}))").alias("prefix"),
    ), "line-sets").where(F.col("n") > 0)
    classes = lines.groupBy("key", "key2").agg(
        F.min(F.struct("doc_id", "line", "n", "bits", "prefix")).alias("first")
    ).select("first.*")

    # Most prefix words are in few classes; one pass per word drops the single ones and
    # finds the earliest class of the others.  The result is kept in buckets of the word,
    # so that joining it with itself moves nothing.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The nearest that another set comes to one of n words is n of n + 1.
    comparable = classes.where(100 * F.col("n") >= percent * (F.col("n") + 1))
    postings = comparable.select("*", F.posexplode("prefix").alias("at", "word")).withColumn(
        "before", F.get("prefix", F.col("at") - 1)
    ).drop("prefix")

    # What both can still share from this word on must reach the similarity, and the
    # words in which they differ must stay within it.
    possible = F.expr(
        "(to_doc_id < doc_id or (to_doc_id = doc_id and to_line < line)) "
        f"and 100 * least(n, to_n) >= {percent} * greatest(n, to_n) "
        f"and (100 + {percent}) * least(n - at, to_n - to_at) >= {percent} * (n + to_n) "
        f"and (100 + {percent}) * bit_count(bits ^ to_bits) <= (100 - {percent}) * (n + to_n)"
    )
    by_word = Window.partitionBy("word").orderBy("doc_id", "line")
    place = ("doc_id", "line", "n", "bits", "at", "before")
    first = F.first(F.struct(*[F.col(c).alias(f"to_{c}") for c in place[:-1]])).over(by_word)
    table = f"shared_words_{uuid.uuid4().hex}"
    postings.repartition(buckets, "word").withColumns({"first": first, "after": F.lead("n").over(by_word)}).where(
        "after is not null or first.to_doc_id <> doc_id or first.to_line <> line"
    ).select(*place, "word", "first.*").select(
        *place, "word", F.when(possible, F.struct("to_doc_id", "to_line")).alias("head")
    ).write.bucketBy(buckets, "word").option(
        "path", keep.folder("shared-words")
    ).option("compression", "zstd").saveAsTable(table)
    keep.collect_garbage()
    shared = spark.table(table)

    # Two classes that also share the word before have met there.
    first_meeting = ~F.coalesce(F.col("before") == F.col("to_before"), F.lit(False))
    pair = ["doc_id", "line", "to_doc_id", "to_line"]
    # Of all first classes of its words, a class is compared with the one it meets most.
    met = shared.where("head is not null").groupBy("doc_id", "line", "head").count().groupBy("doc_id", "line").agg(
        F.max(F.struct("count", "head"))["head"].alias("head")).select("doc_id", "line", "head.*")
    settled = _similar(docs, met, percent, keep)
    still_open = shared.drop("head").join(settled, ["doc_id", "line"], "left_anti")
    earlier = shared.select("word", *[F.col(c).alias(f"to_{c}") for c in place])
    rest = _similar(docs, still_open.join(earlier, "word").where(possible & first_meeting).select(*pair), percent, keep)
    spark.sql(f"DROP TABLE {table}")

    # A class goes with all its lines if its first one does; else that one stays.
    firsts = lines.groupBy("key", "key2").agg(F.min(F.struct("doc_id", "line")).alias("first")).select("first.*")
    kept = firsts.join(settled.unionByName(rest), ["doc_id", "line"], "left_anti")
    return lines.select("doc_id", "line").join(kept, ["doc_id", "line"], "left_anti")


def without_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` without their repeated lines; all columns stay, ``text`` is shortened.
    Documents that lose lines and have no word left go."""
    removed = repeated_lines(docs, percent).groupBy("doc_id").agg(F.collect_set("line").alias("_removed"))
    kept = F.expr("array_join(filter(split(text, '\\n'), (line, i) -> not array_contains(_removed, i)), '\\n')")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)
    shorter = docs.join(removed, "doc_id", "left").withColumn("text", text)
    return shorter.where(F.col("_removed").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
