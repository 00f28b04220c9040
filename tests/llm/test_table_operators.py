"""Searches, groups, spans, rules and revisits over small tables, against plain versions; odd rows and empty tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from listing_analytics.llm import metric_tree, near_duplicates, packing, quality_rules, repeated_spans, revisits, url_rules
from listing_analytics.llm.queries import PAGE_RULES, tokenizer_file


def _documents(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, count string")


def _copies():
    """Texts made for the test: variants of one text, a chain of small changes, short texts, nulls."""
    rnd = random.Random(5)
    base = [f"w{rnd.randint(0, 9999)}" for _ in range(120)]
    texts = [" ".join(base), " ".join(base).upper(), None, "", "one two", "One  two", "three"]
    for _ in range(60):
        words = list(base)
        for _ in range(rnd.randint(0, 8)):
            words[rnd.randrange(len(words))] = "new" + str(rnd.random())
        texts.append(" ".join(words))
        base = words if rnd.random() < 0.3 else base
    return texts


def test_near_duplicates_equal_all_pairs(spark):
    texts = _copies()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = near_duplicates.near_duplicate_groups(_documents(spark, texts), 4).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, label))]
    kept = near_duplicates.keep_one_of_each(_documents(spark, texts), 4)
    assert kept.columns == ["doc_id", "text", "count"] and kept.count() == len(set(label))


def test_rows_that_repeat_an_id_keep_their_text(spark):
    rnd = random.Random(3)
    one, two, three = (" ".join(f"w{rnd.randint(0, 9999)}" for _ in range(120)) for _ in range(3))
    rows = [(1, one), (2, two), (2, two), (3, one + " more"), (3, three), (4, two + " more"), (5, None)]
    documents = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    groups = near_duplicates.near_duplicate_groups(documents).where("kept").collect()
    assert sorted((r.doc_id, r.component_id) for r in groups) == [(1, 1), (2, 2), (3, 3), (5, 5)]
    left = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.drop_near_duplicates(spark, documents, ""), "").collect()
    assert sorted((r.doc_id, r.text or "") for r in left) == [(1, one), (2, two), (3, three), (5, "")]


def test_stages_keep_columns_of_any_name(spark):
    names = ["row", "key", "_key", "_id", "text_key", "spans", "again", "votes", "doc_id_start", "label", "a b"]
    text = " ".join(f"w{i}" for i in range(90))
    rows = [(i, t, *[f"{n}{i}" for n in names]) for i, t in enumerate([text, text + " more", text[50:300] + " x", None, ""])]
    documents = spark.createDataFrame(rows, ["doc_id", "text", *names])
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    cut = repeated_spans.remove_repeated(documents)
    assert cut.columns == documents.columns
    assert sorted(tuple(r)[2:] for r in cut.collect()) == sorted(r[2:] for r in rows)


@pytest.mark.parametrize("shard", [1 << 20, 2_000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(repeated_spans, "SHARD", shard)
    rnd = random.Random(7)
    base = "".join(rnd.choice("abcdefg é") for _ in range(700))
    texts = [base[rnd.randint(0, 400):][:rnd.randint(100, 350)] + str(rnd.random()) * 3 + base[rnd.randint(0, 600):] for _ in range(40)]
    texts += [base, base, "a" * 500, "a" * 199, "\0" * 300, "", None, "é" * 150]
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for t in raw:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    expected = []
    for t in raw:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        left = np.frombuffer(t, np.uint8)[~gone].tobytes()
        expected.append((len(t), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])[:len(t)]).sum()), hashlib.sha256(left).hexdigest()))
    got = repeated_spans.removal_report(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == expected


def test_vector_search_equals_brute_force(spark):
    rnd = np.random.default_rng(2)
    vectors = rnd.normal(size=(300, 8)).round(1).tolist() + [[0.5] * 8] * 50  # many ties
    rows = [(i, v) for i, v in enumerate(vectors[:349])] + [(900, None), (920, [float("nan")] * 8), (940, [None] * 8), (349, [])]
    vectors[349] = [0.0] * 8
    got = metric_tree.top_k(metric_tree.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), F.col("vec_id") % 20 == 0).collect()
    whole = np.floor(64 * np.array(vectors)).astype(int)
    expected = set()
    for q in range(0, 350, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(350), -score)) if i != q][:20]
        expected |= {(q, k + 1, int(i), int(score[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_metric_tree_skips_nodes_and_misses_nothing(spread):
    rnd = np.random.default_rng(4)
    vectors = (rnd.normal(size=(40, 6))[rnd.integers(0, 40, 5_000)] * 200 + spread * 60 * rnd.normal(size=(5_000, 6))).astype(np.int64)
    ids = rnd.permutation(5_000)
    tree = metric_tree.MetricTree(ids, vectors, page=32, fanout=8)
    scored = []
    tree.vectors = tree.vectors.view(type("Counted", (np.ndarray,), {"__getitem__": lambda v, at: scored.append(len(at)) or np.asarray(v)[at]}))
    found, scores = tree.search(ids[:60], vectors[:60], 5)
    every = vectors[:60] @ vectors.T
    for i in range(60):
        best = [j for j in np.lexsort((ids, -every[i])) if j != i][:5]
        assert found[i].tolist() == ids[best].tolist() and scores[i].tolist() == every[i, best].tolist()
    assert len(tree.inner.pivots) > 10 and (spread > 1 or sum(scored) < 60 * 5_000 / 4)


def test_url_rules(spark):
    urls = {"http://A.example.com/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"), "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://x.com": ("x.com", "", None, "allow"), "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"), "ftp://b.net/fr/#é": ("b.net", "/fr/", "net/fr/", "block"),
            "net/fr/": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    assert [tuple(r)[1:] for r in url_rules.judge(pages, PAGE_RULES).orderBy("page_id").collect()] == list(urls.values())


def test_revisits_take_the_latest_earlier_response_of_the_same_version(spark):
    def at(day):
        return dt.datetime(2024, 1, day)

    rows = [(1, "http://X.org/a/", at(1), "response", {"ETag": '"v1"', "Content-Type": "text/html", "Date": "1"}), (2, "https://x.org:443/a#top", at(3), "response", {"ETag": '"v2"', "Date": "3"}),
            (3, "http://x.org/a", at(2), "revisit", {"etag": 'W/"v1"', "date": "2", "content-type": "none"}), (4, "http://x.org/a", at(4), "revisit", {"etag": '"v1"'}),
            (5, "http://x.org/b", at(4), "revisit", None), (6, None, at(4), "revisit", {}), (7, "http://x.org/a", at(1), "revisit", {}), (8, "http://x.org/a", None, "revisit", {})]
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, "record_id long, url string, captured timestamp, kind string, headers map<string,string>")).collect()}
    assert {k: (r.status, r.response_id) for k, r in got.items()} == {3: ("resolved", 1), 4: ("changed", 2), 5: ("unresolved", None), 6: ("unresolved", None), 7: ("unresolved", None), 8: ("unresolved", None)}
    assert got[3].headers == {"etag": 'W/"v1"', "date": "2", "content-type": "text/html"}


def test_empty_tables(spark):
    nothing = _documents(spark, ["x"]).where("doc_id < 0")
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    assert repeated_spans.removal_report(nothing).count() == 0 == repeated_spans.remove_repeated(nothing).count()
    assert quality_rules.judge(nothing).count() == 0 == quality_rules.keep_clean(nothing).count()
    assert packing.pack_documents(nothing, tokenizer_file("word_bpe_49k.json").decode()).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert metric_tree.top_k(metric_tree.usable(vectors), F.lit(True)).count() == 0
