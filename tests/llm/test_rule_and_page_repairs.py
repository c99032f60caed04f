"""Cases in which one part of the input must not change what another part gives."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from procurelens.llm import benchmark_leaks, mixing, page_text, url_rules


def article(page: str) -> str:
    return " | ".join(text for _, text in page_text.page_blocks(page))


def test_layout_classes_and_unclosed_paragraphs_keep_the_text():
    assert article('<div class="content has-sidebar"><p>the whole story</p></div>') == "the whole story"
    assert article('<div class="sidebar"><p>menu</p></div><p>story</p>') == "story"
    assert article('<p class="notice">x<p>body one<p>body two') == "body one | body two"
    assert article('<div><p class="notice">x</div>body') == "body"


def test_unclosed_tags_take_linear_time():
    start = time.perf_counter()
    page_text.page_blocks("<a " * 100_000 + "<! " * 100_000)
    assert time.perf_counter() - start < 5


def test_url_verdicts_do_not_depend_on_the_number_of_indexes(spark):
    # Equally long rules for one URL: the longer host wins, whichever index holds it.
    rules = spark.createDataFrame(
        [("b.co", "/abcde", "allow"), ("a.b.co", "/abc", "block"), ("co", "/", "allow"), ("b.co", "/x", "block"), ("x.b.co", "/", "allow")],
        "host string, path string, verdict string")
    urls = spark.createDataFrame([(f"http://{h}/{p}",) for h in ("a.b.co", "b.co", "x.b.co", "co") for p in ("abcdef", "x", "")], "url string")
    results = [{row.url: (row.rule, row.verdict) for row in url_rules.judge_urls(urls, "url", rules, rules_per_index=n).collect()}
               for n in (100, 2, 1)]
    assert results[0] == results[1] == results[2]
    assert results[0]["http://a.b.co/abcdef"] == ("a.b.co/abc", "block")


def test_mixing_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, "a b c", "xy"[i % 2], i, i, i, i, i, i) for i in range(20)],
                                 "doc_id long, text string, source string, blocks long, parts long, passes long, quota long, shards long, fillers long")
    mixed = mixing.mix_sources(docs, [3, 1, 2], shards=2)
    assert mixed.columns[:9] == docs.columns
    assert mixed.where(F.col("blocks") == F.col("doc_id")).count() == 20


def test_part_of_a_long_item_is_found(spark):
    words = [f"word{i * 7919 % 1000}" for i in range(60)]
    item = " ".join(words)
    docs = spark.createDataFrame([(1, "before " + item[130:280] + " after"), (2, " ".join(reversed(words)))], "doc_id long, text string")
    leaks = benchmark_leaks.mark_leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert {row.doc_id: [leak.item_id for leak in row.leaks] for row in leaks.collect()} == {1: [5], 2: []}
