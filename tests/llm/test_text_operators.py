"""Text operators on small tables made up for these tests, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from procurelens.llm import (benchmark_leaks, language_model, mixing, near_duplicates,
                             page_text, quality, sharding, top_vectors, url_rules)

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def words(seed: int, count: int) -> list[str]:
    dice = random.Random(seed)
    return ["".join(dice.choice("abcdefghijklmnoprstuvwz") for _ in range(dice.randint(2, 8))) for _ in range(count)]


BASE = words(1, 200)
EDITED = BASE[:100] + ["changed"] + BASE[101:]
ODD_ROWS = [
    (1, " ".join(BASE), "en", "a", "x"), (2, " ".join(EDITED), "en", "b", "x"), (3, " ".join(BASE), "en", None, None),
    (4, " ".join(words(2, 200)), "de", "a", "x"), (5, None, None, "a", "x"), (6, "", "en", "b", "x"), (7, "one", "en", "b", "x"),
    (8, " ".join(words(3, 20_000)), "en", "c", "x"), (None, "\n\n", "en", "c", "x"), (9, "same\nsame\n" + " ".join(words(4, 30)), "en", "a", "x"),
    (9, "same\nsame\n" + " ".join(words(4, 30)), "en", "a", "x")]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(ODD_ROWS if request.param == "odd" else [], SCHEMA)


def test_near_duplicates(docs):
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(rows) == docs.count()
    classes = {row.doc_id: row.class_id for row in rows}
    if rows:
        assert classes[1] == classes[2] == classes[3] == 1
        assert classes[5] == classes[6] == 5
        assert [classes[i] for i in (4, 7, 8, 9)] == [4, 7, 8, 9]
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == ([0, 1, 4, 5, 7, 8, 9] if rows else [])


def test_mixing(docs):
    rows = mixing.mix_sources(docs, [3, 1, 2], shards=5).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert len(row.places) == row.copies <= 2
        assert all(0 <= place.shard < 5 for place in row.places)
        assert row.target <= 2 * row.source_size + 1e-6


def test_mixture_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (5 + i % 20)), "en", "abc"[i % 3], "") for i in range(600)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), [3, 1, 2], shards=4).cache()
    for row in mixed.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(row.taken - row.target) <= 5
    assert mixed.select(F.explode("places.shard").alias("shard")).distinct().count() == 4


def test_sharding(docs, spark):
    rows = sharding.shard_documents(docs, 3).collect()
    assert len(rows) == docs.count()
    for shard in range(3):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    even = spark.createDataFrame([(i, "x" * (50 + i * 7 % 90), "en", "a", "") for i in range(2000)], SCHEMA)
    sizes = [row.bytes for row in sharding.shard_documents(even, 7).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 7 and max(sizes) < 1.03 * min(sizes)


def test_quality(docs, spark):
    good = [(i, "\n".join(" ".join(words(i * 9 + j, 12)).capitalize() + "." for j in range(3)), "en", "a", "") for i in range(60)]
    bad = [(100 + i, " ".join(w + "###" for w in words(i, 30)), "en", "a", "") for i in range(60)]
    table = spark.createDataFrame(good + bad, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 100)) for i, *_ in good[:40] + bad[:40]] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(table, labels)
    scores = {row.doc_id: row.score for row in quality.score_quality(table, model).collect()}
    assert all((score > 0.5) == (i < 100) for i, score in scores.items())
    assert all(0 <= row.score <= 1 for row in quality.score_quality(docs, model).collect())
    assert quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).count() == docs.count()


def test_benchmark_leaks(docs, spark):
    item = " ".join(BASE[20:60])
    benchmark = spark.createDataFrame([(1, item), (2, " ".join(words(99, 40))), (3, None), (4, ""), (None, "x")], "item_id long, text string")
    found = {row.doc_id: [x.item_id for x in row.leaks] for row in benchmark_leaks.mark_leaks(docs, benchmark).collect()}
    assert {i for i, items in found.items() if items} == ({1, 2, 3} if found else set())
    edited = item[:50] + "zz" + item[53:]
    table = spark.createDataFrame([(1, "before it " + edited.upper() + " after")], "doc_id long, text string")
    assert 0 < benchmark_leaks.mark_leaks(table, benchmark).first().leaks[0].edits <= 5
    assert benchmark_leaks.mark_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_language_model(docs):
    rows = language_model.score_documents(docs, F.col("doc_id") == 2).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.score < 0 and row.base_score < 0 and row.n_known <= row.n_tokens
    if rows:
        held_out = next(row for row in rows if row.held_out)
        assert (held_out.doc_id, held_out.n_tokens, held_out.n_known) == (2, 201, 200)
        assert held_out.score > held_out.base_score


def test_language_model_prefers_seen_bigrams(spark):
    rows = [(1, "a b a b a b"), (2, "c d c d"), (10, "a b"), (11, "a d"), (12, "a zz")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    score = {row.doc_id: row for row in language_model.score_documents(table, F.col("doc_id") >= 10).collect()}
    assert score[1].train_tokens == 12
    assert score[12].n_known == 2
    assert score[10].score > score[11].score > score[12].score


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")], "host string, path string, verdict string")
    urls = ["http://a.example.com/en/x?q", "https://WWW.example.com/en/", "http://example.com/fr#a", "http://notexample.org/en/", "http://x.com", "no url", "", None]
    rows = url_rules.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id int, url string"), "url", rules, rules_per_index=2).collect()
    assert [row.rule for row in sorted(rows)] == ["example.com/en/", "www.example.com/en/", "com/", None, None, None, None, None]
    assert [row.verdict for row in sorted(rows)][:2] == ["block", "allow"]
    assert url_rules.judge_urls(spark.createDataFrame([], "id int, url string"), "url", rules.limit(0)).count() == 0


def test_page_text(spark):
    notice = "this site is run by volunteers and lives on your kind donations"
    pages = [(i, f"http://h.org/{i}", f"<body><nav>menu</nav><div>{notice} {' '.join(words(i, 12))}</div></body>") for i in range(5)]
    pages += [(10, "http://h.org/a", "<nav>x</nav><article><h1>T &amp; t</h1><p>one\n two<script>var a='</p>'</script><p>three</article><footer>f</footer>"),
              (11, "http://h.org/b", None), (12, None, ""), (13, "x", "plain < text")]
    texts = {row.page_id: row.text for row in page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts[10] == "T & t\none two\nthree"
    assert [texts[i] for i in range(5)] == [" ".join(words(i, 12)) for i in range(5)]
    assert (texts[11], texts[12], texts[13]) == ("", "", "plain < text")


def test_rare_notices_of_a_large_host_are_boilerplate(spark):
    notice = "our offices stay closed on the last friday of this month"
    pages = [(i, f"http://h.org/{i}", f"<body><div>{notice if i % 500 == 0 else ''} {' '.join(words(i, 12))}</div></body>") for i in range(2000)]
    pages += [(0, "http://other.org", f"<p>{notice}")] * 2
    texts = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in texts if r.url != "http://other.org") == [(i, " ".join(words(i, 12))) for i in range(2000)]
    assert [r.text for r in texts if r.url == "http://other.org"] == [notice] * 2


def test_top_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_vectors, "SHARD_VECTORS", 100)
    dice = random.Random(3)
    rows = [(i, [dice.uniform(-1, 1) for _ in range(6)]) for i in range(450)]
    rows[7] = (7, rows[8][1])
    table = spark.createDataFrame(rows + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_vectors.top_vectors(table, F.col("vec_id") % 50 == 0, k=4).collect()}
    exact = {r.vec_id: [int(1024 * x // 1) for x in r.embedding] for r in table.where("vec_id < 900").collect()}
    for query in range(0, 450, 50):
        scores = sorted((-sum(a * b for a, b in zip(exact[query], v, strict=True)), i) for i, v in exact.items() if i != query)
        assert [found[query, rank] for rank in (1, 2, 3, 4)] == [(i, -s) for s, i in scores[:4]]
    assert top_vectors.top_vectors(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_vectors_for_all_shards_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(top_vectors, "SHARD_VECTORS", 10)
    monkeypatch.setattr(top_vectors, "QUERY_BLOCK", 50)
    table = spark.range(1000).selectExpr("id AS vec_id", "transform(sequence(1, 32), i -> cast(sin(id * i) AS float)) AS embedding")
    # The queries take 26 kB, so they may be broadcast; their copies for 100 shards take 2.6 MB.
    limits = {"spark.sql.autoBroadcastJoinThreshold": "50000", "spark.sql.maxBroadcastTableSize": "2000000"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        assert top_vectors.top_vectors(table, F.col("vec_id") % 10 == 0, k=2).count() == 200
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_pipeline_runs_every_stage(spark, tmp_path):
    spark.createDataFrame(ODD_ROWS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (4, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words(2, 40)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in rows}.isdisjoint({2, 3, 4})
