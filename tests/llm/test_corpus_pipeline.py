"""Every stage of the pipeline on odd documents.  All texts are made up."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from daytally.llm.tokens import WordEncoder

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, "
          "items string, spans string, predicted string")
LINE = "the old mill by the river grinds corn for nine villages every autumn"
ROWS = [(1, f"{LINE}\n\nanother line of quite different words about ships"), (2, f"{LINE}\n\n{LINE}\n"), (3, None), (4, ""),
        (5, "\n"), (6, f"{LINE}\nmany sailors crossed the bay before the storm began"), (7, "a b c " * 5000)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (6, 1, 0), (7, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", "many sailors crossed the bay before the storm began"), (None, None)],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, None, None, len(t or ""), *["own"] * 5) for i, t in rows], SCHEMA)


def test_stages_keep_columns_and_take_empty_tables(spark, tables):
    docs, none = _docs(spark, ROWS), _docs(spark, [])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert {tuple(r)[5:] for r in kept.collect()} <= {("own",) * 5}, name
        assert stage(spark, none, tables).count() == 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, none, tables).count() == 0


def test_repeated_lines_leave_no_blank_documents(spark, tables):
    kept = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, _docs(spark, ROWS), tables).collect()}
    assert set(kept) == {1, 3, 4, 5, 6, 7}
    assert kept[6].text == "many sailors crossed the bay before the storm began" and kept[6].n_chars == len(kept[6].text)
    assert kept[3].text is None and kept[5].text == "\n"


def test_benchmark_passages_go(spark, tables):
    assert 6 not in {r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, _docs(spark, ROWS), tables).collect()}


def test_added_tokens_are_encoded_as_by_the_plain_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ["one <|endoftext|> two", "<|endoftext|>", "plain words, and more.", "a<|endoftext|>b <|endoftext"]
    got = [memoryview(ids).cast("I").tolist() for ids in WordEncoder(path).encode(texts)]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]
