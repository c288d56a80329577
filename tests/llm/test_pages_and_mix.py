"""Main text of made-up pages, source mixes against their targets, and the whole pipeline."""

import math
import re
import time

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import mixing
from tessera.llm.html_text import extract_main_text, main_text

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Site</a></header>
<nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div id=content><h1>Big  news</h1><p>First &amp; <b>bo</b>ld&nbsp;text,<br>more of it here.<p>Second paragraph with a <a href=x>link</a> inside.
<form><label>Name</label><input></form></div><div class="comments"><p>Nice one, reader comment of some length here</p></div>
<aside>Side</aside><footer>&copy; foot</footer></body></html>"""


def test_main_text(spark):
    want = "Big news First & bold text, more of it here. Second paragraph with a link inside."
    assert main_text(PAGE) == want
    assert main_text("<article><header><h1>A</h1></header><p>b</p></article><div>other words in plenty here</div>") == "A b"
    assert main_text("plain words") == "plain words" and main_text("<p>cut <b>off") == "cut off" and main_text("<script>x</script>") == ""
    rows = [(1, "u", PAGE, 1), (2, None, None, 1), (3, "v", "", 1), (3, "v", "", 1)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).orderBy("page_id").collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, want, len(want)), (2, "", 0), (3, "", 0), (3, "", 0)]


STORY, SEQUEL = ("<p>" + f"{words} with many plain words in it. " * 5 + "</p>" for words in ("A long sentence", "The second part"))
TEASER = "<article><h3><a href=/x>Teaser</a></h3><p>Read on.</p></article>"


def plain(html):
    return " ".join(re.sub("<[^>]*>", " ", html).split())


def test_density_chooses_and_marks_adjust():
    assert main_text(f"<div>{TEASER * 3}</div><div>{STORY * 3}</div>") == plain(STORY * 3)
    assert main_text(f"<article>{STORY * 2}</article><article>{SEQUEL * 2}</article>") == plain(STORY * 2 + SEQUEL * 2)
    assert main_text(f"<main><h1>News</h1><article>{STORY * 2}</article>{TEASER * 2}</main><div>{SEQUEL}</div>") == plain("News " + STORY * 2)


def test_layout_names_do_not_drop_the_story():
    advert = f'<div class="sidebar">{SEQUEL}</div>'
    for before, after in (('<div class="layout has-sidebar"><article>', "</article>"), ('<div class="content no-sidebar"><div>', "</div>"),
                          ("<form><div>", "</div><input>"), ('<main><div class="layout has-sidebar">', "")):
        assert main_text(f"{before}{STORY * 2}{after}{advert}") == plain(STORY * 2)
    assert main_text(f"<div>{STORY}</div><div class=comments>{SEQUEL * 6}</div>") == plain(STORY)
    assert main_text(f"<div class=ad>{SEQUEL}</div><article><h1>Short</h1>{STORY}</article>") == plain("Short " + STORY)


def test_tags_that_html_lets_out():
    assert main_text(f"<html><head><title>T</title><body><article>{STORY}</article>") == plain(STORY)
    assert main_text(f"<title>T</title><meta name=a><div>{STORY}</div>") == plain(STORY)
    assert main_text(f"<head><title>T</title><link rel=x>{STORY}") == plain(STORY)
    assert main_text("<head><title>T</title>plain words") == "plain words"


def test_unclosed_tags_take_linear_time():
    def seconds(n):
        begin = time.process_time()
        assert len(main_text("<p>" + "<b>word " * n)) == 5 * n - 1
        return time.process_time() - begin

    assert seconds(40_000) < 40 * max(seconds(4_000), 0.02)


def sources(spark):
    rows = [(i, "word " * 40, "big" if i % 10 else ("small" if i % 20 else None)) for i in range(4000)]
    return spark.createDataFrame([*rows, (5000, None, "big"), (5001, "", "empty")], "doc_id long, text string, source string")


def test_mix_meets_its_limit(spark):
    docs = sources(spark)
    got = mixing.mix_sources(docs, most_repeats=3.0)
    assert got.count() == docs.count()
    by = {r.source: r for r in got.where("tokens > 0").groupBy("source").agg(
        F.sum("tokens").alias("n"), F.sum(F.col("tokens") * F.col("copies")).alias("read"), F.max("copies").alias("most"), F.min("copies").alias("least"), F.first("weight").alias("w")).collect()}
    total = sum(r.n for r in by.values())
    assert set(by) == {"big", "small", None} and math.isclose(sum(r.w for r in by.values()), 1)
    for r in by.values():
        assert abs(r.read - r.w * total) <= 100 and r.most - r.least <= 1 and r.most <= 3
    assert math.isclose(by["small"].w * total / by["small"].n, 3.0, rel_tol=1e-6)
    assert got.where("tokens = 0 and copies > 0").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_meets_its_entropy(spark):
    weights = [r[0] for r in mixing.mix_sources(sources(spark), entropy=0.9).where("tokens > 0").groupBy("source").agg(F.first("weight")).select("first(weight)").collect()]
    assert math.isclose(-sum(w * math.log(w) for w in weights), 0.9, rel_tol=1e-6)


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns and 0.7 * docs.count() <= kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), sf001).count() == 0
    mixed = corpus_pipeline.run(spark, sf001)
    assert mixed.columns == [*docs.columns, "copies"] and mixed.where("copies < 1").count() == 0


def test_a_mix_can_be_mixed_again(spark):
    docs = sources(spark)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    again = corpus_pipeline.mix_to_weights(spark, mixed, "")
    assert again.columns == mixed.columns and again.count() > 0


def test_ten_thousand_sources(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), (F.col("id") % 10_000).cast("string").alias("source"))
    assert mixing.mix_sources(docs).agg(F.sum("copies")).first()[0] > 25_000
