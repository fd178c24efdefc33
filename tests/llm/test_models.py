"""Trained and numeric operators: held-out accuracy, and exact search against brute force."""

import math
import random

import numpy as np

from kestrel.llm.components import connected_components
from kestrel.llm.quality import good_documents, score_quality
from kestrel.llm.url_filter import judge_urls
from kestrel.llm.vector_search import top_by_inner_product
from kestrel.session import work_dir


def test_quality_on_held_out_labels(spark, documents, sentences):
    rows, labels = [(9000, None), (9001, ""), (None, "no id")], []
    for i in range(1_500):
        words = sentences(20 + i % 50)
        good = i % 5 != 0
        rows.append((i, ". ".join(words) if good else " ".join(w + "%%% |" for w in words)))
        if i % 2:
            labels.append((i, int(good)))
    table, known = documents(rows), spark.createDataFrame(labels, "doc_id long, quality int")
    scores = {r.doc_id: r for r in score_quality(table, known).collect()}
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores.values())
    held = [(scores[d].score >= 0.3) == bool(q) for d, q in labels if scores[d].held_out]
    assert len(held) > 100 and np.mean(held) > 0.97
    kept = good_documents(table, known, 0.3)
    assert kept.columns == table.columns and kept.count() == sum(r.score >= 0.3 for r in scores.values())
    assert {r.score for r in score_quality(table, known.limit(0)).collect()} == {0.5}


def test_top_k_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [round(rng.gauss(0, 0.3), 2) for _ in range(8)]) for i in range(600)]
    rows += [(600 + i, rows[20][1]) for i in range(200)]  # many ties
    odd = [(1000, None), (1020, []), (1040, [None] * 8), (1060, [math.nan] * 8), (1080, [math.inf] * 8), (None, rows[0][1]), rows[40]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    expected = set()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    for q in range(0, 800, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    for size in (4_096, 30):
        got = top_by_inner_product(table, table.where("vec_id % 20 = 0"), block_rows=size)
        assert {tuple(r) for r in got.collect()} == expected
    few = table.where("vec_id < 5")
    assert few.transform(lambda t: top_by_inner_product(t, t.where("vec_id = 0"))).count() == 4
    assert top_by_inner_product(table.limit(0), table.limit(0)).count() == 0


def test_copies_of_queries_are_not_broadcast(spark):
    made = np.random.default_rng(5).normal(size=(4_000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<float>")
    limit = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "20m")
    try:
        assert top_by_inner_product(table, table.where("vec_id % 2 = 0"), block_rows=200).count() == 2_000 * 20
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", limit)


def test_url_verdicts(spark):
    rules = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "bad.net/"))
    urls = [
        ("http://A.Example.com/en/1?x", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/2#t", "www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("http://other.com/x", "other.com", "/x", "com/", "allow"),
        ("http://notbad.net", "notbad.net", "", None, None),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    more = [f"http://shop{i}.com/story/{i}" for i in range(60)] + [f"http://x{i}.bad.net/win-casino/{i}" for i in range(60)]
    unknown = ["http://site.org/win-casino/7", "http://site.org/story/7"]
    table = spark.createDataFrame([(u[0], "x") for u in urls] + [(u, "x") for u in more + unknown], "url string, host string")
    got = {r.url: r for r in judge_urls(table, rules).collect()}
    for url, host, path, rule, verdict in urls:
        r = got[url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)
    assert [got[u].verdict for u in unknown] == ["block", "allow"]
    assert judge_urls(table.limit(0), rules).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, None)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long"), work_dir(spark, "test"))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)}
