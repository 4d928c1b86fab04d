"""Jobs on the corpus tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import (
    decontamination,
    hyperminhash,
    language_id,
    lattice_lm,
    line_dedup,
    outliers,
    packing,
    quality_crf,
    token_store,
    url_trees,
    warc,
    whitening,
)
from daytally.llm.columns import held_out
from daytally.sources.tables import read_table, work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
#: Verdict per host and path start; the longest fitting rule holds.
URL_RULES = {
    "org/": url_trees.ALLOW,
    "example.org/es/": url_trees.BLOCK,
    "example.org/en/1": url_trees.BLOCK,
    "com/fr/": url_trees.ALLOW,
    "com/de/": url_trees.BLOCK,
}


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a line model trained on the labelled
    documents outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_crf.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality_crf.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 1024 tokens
    that mix the sources evenly."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs)
    return language_id.identify_languages(docs.drop("lang"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.withColumn("n_hit", decontamination.hit_words()).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents to a store in the shared folder and
    reports what the files hold."""
    folder = work_dir(spark, "token-store")
    token_store.write_store(read_table(spark, tables_dir, "documents"), folder, tokenizer_path())
    return token_store.read_store(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page's URL."""
    return url_trees.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives in the shared folder and reports their records."""
    records = warc.archive_pages(read_table(spark, tables_dir, "pages"), work_dir(spark, "warc"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether they fit its language and source."""
    return outliers.screen_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return hyperminhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the numbers (from 0) of its lines that repeat an earlier line of the
    corpus; empty if there are none."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    removed = line_dedup.repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    return docs.select("doc_id").join(removed, "doc_id", "left").select(
        "doc_id", F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines")
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight main components, scaled to variance one."""
    white = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    # Beyond 64 bits the squared deviation is null here; the operator has it in full.
    return white.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by word counts and by a subword lattice that
    learn from the documents outside a held-out seventh."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    pieces = lattice_lm.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    scored = lattice_lm.score_texts(read_table(spark, tables_dir, "documents"), pieces, ~held)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
