"""Classifiers by held-out accuracy, vector search by recall."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import language_id, neighbours, quality, queries, url_filter
from ledgerlake.sources.lake import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def lake() -> str:
    return str(data_root() / "sf0.1")


@pytest.mark.parametrize("query, label", [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")])
def test_held_out_accuracy(spark, lake, query, label):
    scores = query(spark, lake)
    assert scores.count() == read_table(spark, lake, "documents").count()
    held = scores.where("held_out").join(read_table(spark, lake, "labels"), "doc_id").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert held > 0.95


def test_quality_is_learnt_from_whole_texts(spark):
    rnd = np.random.default_rng(4)
    vocabulary = [["".join(rnd.choice(list("abcdefghijklmnop"), 7)) for _ in range(400)] for _ in range(3)]
    text = lambda kind, n: " ".join(rnd.choice(vocabulary[kind], n))
    rows = [(i, text(2, 2100) + " " + text(i % 2, 1000), i % 2) for i in range(120)]  # alike in their first 16 KiB
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(docs.where("doc_id < 80"), docs.select("doc_id", "label"))
    right = [(r.score >= 0.5) == r.doc_id % 2 for r in quality.score_quality(docs.where("doc_id >= 80"), model).collect()]
    assert np.mean(right) > 0.95


def test_page_languages_agree_with_the_markup(spark, lake):
    found = queries.page_languages(spark, lake).join(read_table(spark, lake, "pages"), "page_id")
    said = F.regexp_extract("html", 'lang="([a-z]+)"', 1)
    assert found.agg(F.avg((F.col("text_language") == said).cast("double"))).first()[0] > 0.9


def test_text_without_letters_has_no_language(spark, lake):
    model = language_id.fit_languages(read_table(spark, lake, "documents"))
    pages = spark.createDataFrame([(1, None, None), (2, "http://a.example/", "<p>12 34</p>")], "page_id long, url string, html string")
    assert [r.language for r in language_id.page_languages(pages, model).collect()] == [None, None]


def test_only_texts_in_foreign_letters_are_rejected(spark):
    schema = "doc_id long, text string, lang string, source string"
    known = [(i, f"the other people would think that {i} of them were there", "en", "a") for i in range(20)]
    known += [(i, f"die anderen Leute dachten, dass {i} von ihnen dort waren", "de", "b") for i in range(20, 40)]
    silent = [(40, "Re.", "de", "b"), (41, "A.", None, "a"), (42, "12", None, None), (43, "", "xx", "c"), (44, None, None, None)]
    foreign = (50, "こんにちは世界のみなさん", None, "a")
    docs = spark.createDataFrame([*known, *silent, foreign], schema)
    assert sorted(r.doc_id for r in language_id.without_unknown_languages(docs).collect()) == list(range(45))
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.without_unknown_languages(unnamed).count() == 46
    unlearnt = spark.createDataFrame([(1, "A.", "en", "a"), (2, "some words", None, "a")], schema)
    assert language_id.without_unknown_languages(unlearnt).count() == 2

    texts = spark.createDataFrame([(1, "Re.", "de", "a"), (2, "Re.", None, "b"), (3, foreign[1], "de", "b")] + [
        (i, known[i][1], None, "a") for i in range(4, 20)] + [(i, known[i][1], None, "b") for i in range(20, 40)],
        "row long, text string, declared string, host string").withColumn("suffix", F.lit(""))
    found = {r.row: (r.language, r.text_language) for r in language_id.identify_languages(texts, language_id.fit_languages(docs)).collect()}
    assert [found[i] for i in (1, 2, 3, 4)] == [("de", None), ("de", None), (None, None), ("en", "en")]


def test_url_rules(spark):
    urls = ["http://Shop.Example.COM/en/1?x", "http://www.example.com/en/", "https://a.net/es/x#y", "ftp://b.com", "no address", None,
            "http://notexample.com/en/", "http://a.net/es"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"))
    found = {r.page_id: (r.host, r.path, r.rule) for r in got.collect()}
    assert found == {0: ("shop.example.com", "/en/1", "example.com/en/"), 1: ("www.example.com", "/en/", "www.example.com/en/"),
                     2: ("a.net", "/es/x", "net/es/"), 3: ("b.com", "", None), 4: ("", "", None), 5: ("", "", None),
                     6: ("notexample.com", "/en/", "com/"), 7: ("a.net", "/es", None)}


def test_urls_are_learnt_from_every_verdict(spark):
    urls = [f"http://a{i}.com/page/{i}" for i in range(60)] + [f"http://b{i}.net/es/{i}" for i in range(3)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    common = pages.where("url like '%.com/%'").orderBy(F.xxhash64("url")).first().url
    rows = [(i, u) for i, u in enumerate(urls + [common] * 100 + ["http://c.net/other", "http://c.org/other"])]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), sample=40).collect()
    assert len(got) == len(rows)
    found = {r.page_id: r for r in got}
    assert (found[163].verdict, found[163].rule) == ("block", None)
    assert all(r.blocked is not None for r in got)


def test_neighbours_recall_and_odd_vectors(spark):
    x = np.random.default_rng(2).normal(size=(3000, 16))
    x[100:400] = x[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (None, [1.0] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    by = {}
    for r in got:
        by.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(by) == list(range(0, 3000, 50))
    assert sorted(by[0]) == [100, 101, 102, 103, 104]
    for q, found in by.items():
        scores = unit @ unit[q]
        scores[q] = -2
        hits += len(set(found) & set(np.lexsort((np.arange(3000), -scores.round(12)))[:5]))
    assert hits / (5 * len(by)) >= 0.9
