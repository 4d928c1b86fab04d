"""The corpus operators on small, odd tables, against plain Python versions.
All texts and pages are made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from daytally.llm import (
    decontamination,
    hyperminhash,
    language_id,
    line_dedup,
    outliers,
    packing,
    quality_crf,
    token_store,
    url_trees,
    warc,
)
from daytally.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    prose = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(20, 60))) for _ in range(12)]
    near = [re.sub(r"\w+", "zz", prose[0], count=1), prose[1] + " end"]
    odd = [None, "", " ", "\n\n", "one", "a b c", "Ünï çödé 汉字 text", "x  y\n \tz ", prose[0], prose[0].upper()]
    return prose + near + odd + ["\n".join(prose[:6]), " ".join(prose * 40)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, copies, near copies, a very long text, and a column whose
    name clashes with results."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "s0"][i % 2], len(t or ""), "own") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _text(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_packing_places_every_token_once(docs, empty, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    want = {k: [*plain.encode(t, add_special_tokens=False).ids, 0] for k, t in _text(docs).items()}
    for weights in (None, {"s0": 3}):
        pieces = packing.pack_documents(docs, tokenizer, weights, sequence=64, round_sequences=4).collect()
        got = {k: [None] * len(v) for k, v in want.items()}
        stream = {}
        for p in pieces:
            ids = np.frombuffer(p.ids, "<u4").tolist()
            got[p.doc_id][p.start : p.start + p.length] = ids
            for k in range(p.length):
                stream[p.sequence_id * 64 + p.offset + k] = p.queue
        assert got == want
        assert sorted(stream) == list(range(sum(map(len, want.values()))))
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_rounds_hold_the_target_proportions():
    rounds = packing.Rounds(totals=[1000, 500, 70], shares=[1, 1, 1], size=100)
    for number in range(2):
        sent = [rounds.sent(q, number + 1) - rounds.sent(q, number) for q in range(3)]
        assert max(sent) - min(sent) <= 1 and sum(sent) >= 98
    assert [rounds.sent(q, 1000) for q in range(3)] == rounds.totals


def test_every_sequence_holds_the_target_proportions(spark, tokenizer):
    texts = [(i, "a b c d e f g h i " * 20, f"s{i % 10 // 4}") for i in range(60)]
    table = spark.createDataFrame(texts, "doc_id long, text string, source string")
    sent = Counter()
    for p in packing.pack_documents(table, tokenizer, sequence=100).collect():
        sent[p.sequence_id, p.queue] += p.length
    last = max(number for number, _ in sent)
    assert last > 50
    for number in range(last):
        for queue, want in {"s0": 40, "s1": 40, "s2": 20}.items():
            assert abs(sent[number, queue] - want) <= 3


def test_many_sources_keep_their_weights(spark, tokenizer):
    rows = [(i, "a b c d e f g h i " * 9, f"s{max(0, i - 50)}") for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = packing.pack_documents(table, tokenizer, {"s0": 10**6}, sequence=500).where("sequence_id = 0")
    assert first.where("queue = 's0'").agg({"length": "sum"}).first()[0] >= 490


def test_emptied_queues_leave_their_part_to_the_others():
    rounds = packing.Rounds(totals=[1000, 1000, 50], shares=[1, 1, 1], size=100)
    later = [rounds.sent(q, 11) - rounds.sent(q, 10) for q in range(3)]
    assert later == [50, 50, 0]
    for queue, total in enumerate([1000, 1000, 50]):
        assert sum(int(rounds.pieces(queue, at, 10)[0].sum()) for at in range(0, total, 10)) == total


def test_token_store_round_trip(spark, docs, empty, tokenizer, scratch):
    plain = Tokenizer.from_file(tokenizer)
    token_store.write_store(docs, f"{scratch}/full", tokenizer)
    at = 0
    rows = token_store.read_store(spark, f"{scratch}/full").orderBy("doc_id").collect()
    assert len(rows) == docs.count()
    for row, (doc_id, text) in zip(rows, sorted(_text(docs).items()), strict=True):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)
    path = spark.read.parquet(f"{scratch}/full/shards.parquet").first().path
    shard = token_store.Shard(f"{scratch}/full", path)
    assert len(shard.document(int(shard.names[0]))) == shard.counts[0] and shard.document(-5) is None
    token_store.write_store(empty, f"{scratch}/none", tokenizer)
    assert token_store.read_store(spark, f"{scratch}/none").count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    texts = _text(docs)
    sets = {}
    for k, text in texts.items():
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in hyperminhash.near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert hyperminhash.near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_lines_match_all_pairs(docs, empty):
    seen, want = [], set()
    for k, text in sorted(_text(docs).items()):
        for i, line in enumerate(text.split("\n")):
            words = set(WORDS.findall(re.sub("([汉字])", r" \1 ", line)))
            if words:
                if any(100 * len(words & s) >= 80 * len(words | s) for s in seen):
                    want.add((k, i))
                seen.append(words)
    assert want and {(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs).collect()} == want
    shorter = line_dedup.without_repeated_lines(docs)
    assert shorter.columns == docs.columns and shorter.where("text is null").count() == 1
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_short_and_unspaced_lines_are_compared(spark):
    # Made-up lines; the two Thai ones share nearly all letters, not their order.
    thai = "กขคงจฉชซดตถทนบปผพมยรลวสหอ"
    texts = ["menu", "a b c d\n\n \na b c", "menu\nc b a\nd e", "x a b c d\na b c e", "\n",
             "今天天气很好我们去公园散步", "今天天气很好我们去公园散步吧\n明天下雨在家看书", thai, thai[::-1], thai + "ก"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.line) for r in line_dedup.repeated_lines(table).collect()}
    assert got == {(2, 0), (2, 1), (3, 0), (6, 0), (9, 0)}


def test_benchmark_passages_and_blocks(spark, docs, empty):
    prose = _texts()
    items = spark.createDataFrame(
        [(10, prose[2][5:200]), (9, prose[3]), (8, "汉字"), (7, None), (6, "--"), (10, prose[2][5:200])], "item_id long, text string"
    )
    one = {r.doc_id: r for r in decontamination.find_passages(docs, items).collect()}
    many = {r.doc_id: r for r in decontamination.find_passages(docs, items, block_chars=100).collect()}
    assert {k: (r.n_words, r.items, r.spans) for k, r in one.items()} == {k: (r.n_words, r.items, r.spans) for k, r in many.items()}
    assert one[3].items == ["9"] and one[2].items == ["10"] and one[20].items == ["8"] and one[4].items == []
    span = one[20].spans[0]
    assert prose[20][span.start : span.end] == "汉字"
    assert decontamination.find_passages(empty, items).count() == 0
    assert decontamination.find_passages(docs, items.limit(0)).where("size(spans) > 0").count() == 0


def test_text_statistics_match_plain_python(docs, empty):
    for row in outliers.text_statistics(docs).collect():
        text = _texts()[row.doc_id] or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
    assert outliers.screen_documents(docs).count() == docs.count()
    assert outliers.screen_documents(empty).count() == 0


def test_an_extreme_text_is_an_outlier(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choice("abcde") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(60, 90))), "en", "s") for i in range(250)]
    rows.append((999, " ".join(f"w{i}###%%%&&&" for i in range(70)), "en", "s"))
    # Short lines that come again between different neighbours.
    rows.append((998, "\n".join(f"{' '.join(r[1].split()[:2])}\nread more" for r in rows[:20]), "en", "s"))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in outliers.screen_documents(table).where("not kept").collect()} == {998, 999}


def test_the_robust_estimate_settles_as_in_plain_numpy(spark):
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.normal(0, 1, (700, 2)), rng.normal(6, 0.5, (300, 2))])
    table = spark.createDataFrame([(i, "en", "s", *map(float, p)) for i, p in enumerate(points)], "doc_id long, lang string, source string, a double, b double")
    got = {r.doc_id: r.distance for r in outliers.robust_distances(table, ["a", "b"], [0.1, 0.1], 1.386).collect()}
    centre = np.median(points, axis=0)
    spread = np.diag((1.4826 * np.median(abs(points - centre), axis=0) + 0.1) ** 2)
    for _ in range(100):
        away = points - centre
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)
        near = points[distance <= np.quantile(distance, 0.75)]
        centre, spread = near.mean(axis=0), np.cov(near.T, bias=True) + np.eye(2) * 0.01
    distance = distance / max(np.median(distance) / 1.386, 1)
    assert np.allclose([got[i] for i in range(1000)], distance, rtol=0.1, atol=0.1)


def test_small_kinds_are_judged_by_all_rows_of_their_language(spark):
    rng = random.Random(4)
    rows = [(i, "en", "large", rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(300)]
    rows += [(400 + i, "es", None, rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(300)]
    rows += [(904, "es", "small", 0.0, 0.1), (900, "en", "small", 50.0, 50.0), (901, "en", "other", 0.1, 0.0), (902, "fr", None, -50.0, 50.0), (903, None, "x", 0.0, 0.1)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, a double, b double")
    judged = outliers.robust_distances(table, ["a", "b"], [0.1, 0.1], 1.386)
    assert judged.columns == [*table.columns, "distance"]
    got = {r.doc_id: r.distance for r in judged.collect()}
    assert len(got) == judged.count() == len(rows)
    assert {k for k, distance in got.items() if distance > 36} == {900, 902}


def test_line_model_separates_junk():
    rng = random.Random(1)
    clean = [". ".join(" ".join(rng.choice(["sun", "moon", "river", "stone", "walks", "green"]) + str(k) * 0 for k in range(4)) for _ in range(3)) for _ in range(80)]
    junk = ["a clean line first\n" + "\n".join("BUY%%% NOW### CHEAP$$$" for _ in range(4)) for _ in range(80)]
    model = quality_crf.train(clean[:60] + junk[:60], [1] * 60 + [0] * 60)
    scores = model.score(clean[60:] + junk[60:] + [""])
    assert scores[:20].min() > 0.7 > scores[20:40].max() and 0 <= scores[40] <= 1
    assert quality_crf.train([], []).score(["x"])[0] > 0.7


def test_language_model_and_unknown_texts():
    rng = random.Random(2)
    def make(letters):
        return [" ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(20)) for _ in range(30)]
    model = language_id.train({"aa": make("abcdei"), "zz": make("uvwxyz")})
    names, scores, rejected = model.predict(["abide bad cab", "wxyz uvw zux", None, "", "12 !", "Я не знаю этот язык"])
    assert names[:5] == ["aa", "zz", "und", "und", "und"] and names[5] in ("aa", "zz")
    assert min(scores[:2]) > 0.5 and rejected == [False, False, True, True, True, True]
    assert language_id.train({}).predict(["text"])[0] == ["und"]


def test_urls_follow_the_longest_rule(spark):
    urls = [None, "no scheme", "http://a.ORG", "http://a.org/x", "https://example.org/es/1?b#c", "http://example.org.evil/", "ftp://x.com/de/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_trees.judge_urls(pages, rules).collect()}
    assert got == {0: ("", "", None), 1: ("", "", None), 2: ("a.org", "", None), 3: ("a.org", "/x", "org/"),
                   4: ("example.org", "/es/1", "example.org/es/"), 5: ("example.org.evil", "/", None), 6: ("x.com", "/de/", "com/de/")}
    assert url_trees.judge_urls(pages.limit(0), rules).count() == 0


def test_repeated_urls_do_not_crowd_out_a_verdict(spark):
    urls = [f"http://good.org/page{k}" for k in range(10)] + [f"http://bad.biz/x/y/z/{k}?a=1&b=2&c=3" for k in range(10)]
    urls = urls * 25 + ["http://other.biz/x/y/z/5?a=1&b=2&c=3", "http://other.org/page5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_trees.judge_urls(pages, {"good.org/": "allow", "bad.biz/": "block"}, sample=20)
    assert [r.verdict for r in judged.where("rule is null").orderBy("page_id").collect()] == ["block", "allow"]


def test_archives_round_trip(spark, scratch):
    html = [None, "", "é" * 500, "é" * 500, "x" * 999, "x" * 999, "a\r\n\r\nWARC/1.1\r\n\r\n" * 90, "é" * 500]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://h/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_pages(pages, f"{scratch}/warc").collect()}
    for i, text in enumerate(html):
        assert got[i].payload_bytes == len((text or "").encode())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 7) if i in (2, 3) else ("response", None))
        assert got[i].payload is None if i in (2, 3) else bytes(got[i].payload) == (text or "").encode()
    assert warc.archive_pages(pages.limit(0), f"{scratch}/none").count() == 0
