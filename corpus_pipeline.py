"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and gets all that the one before it kept.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import decontamination, hyperminhash, line_dedup, packing, quality_crf
from daytally.llm.jobs import tokenizer_path
from daytally.sources.tables import persist_table, read_table


def _set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that none shares its name with
    a column that an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))


def _put_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return found.select(*[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose lines look bad to a model trained on the labelled ones."""
    model = quality_crf.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return _put_back(quality_crf.score_quality(_set_apart(docs), model).where("predicted = 1"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that repeat an earlier line of the corpus, and documents that have no
    word left then.  ``n_chars`` follows the text; null texts stay as they are."""
    return line_dedup.without_repeated_lines(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id."""
    dropped = hyperminhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = decontamination.find_passages(_set_apart(docs), read_table(spark, tables_dir, "benchmark"))
    return _put_back(found.where(F.size("spans") == 0), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences that mix the sources in proportion."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = persist_table(spark, stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
