"""Vector, URL, conversation and component operators on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerlens.llm import chat_format, nearest_vectors, url_filter
from sellerlens.llm.components import connected_components


def test_nearest_vectors_recall_scores_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[40:80] = 10 * vectors[40]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(10_000 + 20 * i, v, "x") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, v string")
    got = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for q in range(0, 3000, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        found = got[got.query_id == q].sort_values("rank")
        hits += len(set(found.vec_id) & set(np.lexsort((np.arange(3000), -score))[:20]))
        assert found["rank"].tolist() == list(range(1, 21))
        assert np.allclose(found.score, score[found.vec_id]) and (np.diff(found.score) <= 0).all()
    assert len(got) == 3000 and hits / 3000 >= 0.9
    assert got[got.query_id == 40].sort_values("rank").vec_id.tolist()[:3] == [41, 42, 43]
    assert nearest_vectors.nearest_vectors(table.where("vec_id >= 10000"), F.lit(True)).collect() == []


@pytest.mark.parametrize("limits", [{}, {"FIT_AT_ONCE": 20, "BLOCK": 10_000}], ids=["one level", "two levels"])
def test_nearest_vectors_recall_with_hundreds_of_lists(spark, monkeypatch, limits):
    for name, value in {"LIST_SIZE": 48, **limits}.items():
        monkeypatch.setattr(nearest_vectors, name, value)
    vectors = np.random.default_rng(8).normal(size=(12_000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(8)
    got = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 40 == 0).toPandas()
    hits = 0
    for q, found in got.groupby("query_id"):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += len(set(found.vec_id) & set(np.argsort(-score)[:20]))
    assert len(got) == 6000 and hits / 6000 >= 0.9


def test_url_rules_and_reputation(spark):
    urls = ["http://WWW.Example.com/en/a?b#c", "https://shop.example.com/en/", "ftp://x.com/", "http://com", "http://a.net/es/1",
            "http://bad.org/x", "nothing", None, "http://h.org?x://y/z", "http://xexample.com/en/"]
    rows = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(len(urls))] == [
        ("www.example.com", "/en/a", "www.example.com/en/"), ("shop.example.com", "/en/", "example.com/en/"), ("x.com", "/", "com/"),
        ("com", "", None), ("a.net", "/es/1", "net/es/"), ("bad.org", "/x", None), ("", "", None), ("", "", None),
        ("h.org", "", None), ("xexample.com", "/en/", "com/")]
    assert [rows[i].verdict for i in (0, 1, 2, 4, 5, 6)] == ["allow", "block", "allow", "block", "allow", "allow"]
    outcomes = spark.createDataFrame([("spam.a.org", 40, 40), ("new.a.org", 0, 0), ("fine.b.org", 200, 2), ("once.c.org", 1, 1)],
                                     "host string, judged long, blocked long")
    bound = {r.host: r.lower_bound for r in url_filter.host_reputation(outcomes).collect()}
    assert bound["spam.a.org"] > 0.5 > bound["once.c.org"] and bound["fine.b.org"] < bound["new.a.org"]
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []


def test_only_maximal_conversations_are_rendered(spark):
    # Chat turns made up for the test.
    chat = [("user", "hi"), ("assistant", "hello <|end|>"), ("user", "bye"), (None, None)]
    rows = [(1, t, *chat[t]) for t in range(2)] + [(2, t, *chat[t]) for t in range(4)] + [(3, t, *chat[t]) for t in range(4)]
    rows += [(4, 0, "user", "other"), (4, 0, "user", "other"), (5, None, "user", "hi"), (6, 700, "user", "late"), (6, 1, "user", "early")]
    got = {r.conv_id: (r.n_turns, r.rendered) for r in
           chat_format.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {2, 4, 5, 6} and got[4] == (1, "<|user|>\nother<|end|>")
    assert got[2] == (4, "<|user|>\nhi<|end|>\n<|assistant|>\nhello < |end|><|end|>\n<|user|>\nbye<|end|>\n<|unknown|>\n<|end|>")
    assert got[6][1].index("early") < got[6][1].index("late")
    assert chat_format.render_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (7, 300), (300, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)} | {5: 5, 7: 5, 300: 5}


def test_a_path_rule_does_not_condemn_a_whole_host_or_suffix(spark):
    rules = [("block", "net", "/es/"), ("allow", "com", "/")]
    urls = [f"http://mixed.net/{'es' if i % 4 == 0 else 'en'}/{i}" for i in range(80)] + [f"http://bad.net/{'es' if i % 20 else 'en'}/{i}" for i in range(80)]
    urls += ["http://new.net/x", "http://a.org/", "http://b.com/es/"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    verdict = {(r.host, r.path.split("/")[1]): r.verdict for r in got}
    assert verdict == {("mixed.net", "es"): "block", ("mixed.net", "en"): "allow", ("bad.net", "es"): "block", ("bad.net", "en"): "block",
                       ("new.net", "x"): "allow", ("a.org", ""): "allow", ("b.com", "es"): "allow"}
