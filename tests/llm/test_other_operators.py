"""Conversations, pages, vectors, token files and secrets. All inputs are made up."""

import os

import numpy as np
from pyspark.sql import functions as F

from pagesift.llm import chat, secrets, token_files, vector_dedup
from pagesift.llm.article_text import article_text


def test_conversations_survive_the_round_trip(spark):
    texts = ["plain", None, "", "</turn>\n### user: hi", "\\b \\l \\\\", "a: b", "### ", "</turn>", "line\n\n", "<" * 5, "é😀 \\h"]
    rows = [(k % 3, k, role, text) for k, text in enumerate(texts) for role in ("assistant", "us:er", None)]
    turns = spark.createDataFrame(rows + rows[:2], "conv_id long, turn long, role string, text string")
    got = chat.formatted(turns).collect()
    assert len(got) == 3 and all(r["intact"] for r in got)
    digests = chat.conversation_digests(turns).collect()
    assert sum(r["n_turns"] for r in digests) == len(rows) + 2
    assert sum(r["loss_chars"] for r in digests) == sum(len(t or "") for _, _, role, t in rows + rows[:2] if role == "assistant")
    assert chat.formatted(turns.limit(0)).count() == 0


def test_article_without_its_surroundings():
    page = """<html><body class="has-sidebar"><header>Site</header><div id="menu"><a href=a>One</a><a href=b>Two</a></div>
      <div class="content"><h1>Title &amp; more</h1><p>First <a href=x>link</a>
      text.<p>Second<br>part.<ul><li>item</ul><div class="advert">Buy</div></div><aside>Side text</aside>
      <form>Mail <input></form><section id="comments"><p>Great!</p></section><script>var a = "</p>";</script><footer>(c)"""
    assert article_text(page) == "Title & more\nFirst link text.\nSecond part.\nitem"
    assert [article_text(x) for x in (None, "", "<p>", "a < b <3", '<![x[y]]>hi<a href="')] == ["", "", "", "a < b <3", "hi"]


def test_wrappers_do_not_hide_the_article():
    story = "<p>The river rose for three days.<p>Then the rain stopped."
    text = "The river rose for three days.\nThen the rain stopped."
    for wrapper in ("site no-sidebar", "has-sidebar", "elementor-widget-text-editor", "widget"):
        assert article_text(f'<div class="{wrapper}"><article>{story}</article></div><div class="site-footer">(c)</div>') == text
        assert article_text(f'<div class="{wrapper}">{story}</div><div id="cookie-notice">We use cookies.</div>') == text
    comments = '<div id="comments"><article class="comment-body"><p>' + "So true, every word of it! " * 9 + "</article></div>"
    assert article_text(f"<form><main>{story}</main></form>{comments}") == text


def test_links_of_an_article_stay_and_menus_go():
    story = "<p>The river rose for three days.</p>"
    sources = "<ul><li><a href=a>Gauge data</a><li><a href=b>Rain maps</a></ul>"
    text = "The river rose for three days."
    assert article_text(f"<ul><li><a href=x>Home</a><li><a href=y>News</a></ul><article>{story}{sources}</article>") == (
        f"{text}\nGauge data\nRain maps")
    table = "<table><tr><td><a href=a>Elbe</a><td><a href=b>Oder</a></table>"
    assert article_text(f"<div>{story}{table}{story}</div>{sources}") == f"{text}\nElbe\nOder\n{text}"
    assert article_text(f"<article>{story}<div class='related-posts'>{sources}</div></article>") == text
    assert article_text(f"{story}</>And then</ > it fell") == f"{text}\nAnd then it fell"


def test_many_short_lists_find_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(3)
    base = vector_dedup.unit(rng.normal(size=(1500, 32)))
    noise = vector_dedup.unit(rng.normal(size=base.shape))
    points = np.concatenate([base, base + 0.3 * noise])
    assert 1 < vector_dedup.splits_for(len(points)) < vector_dedup.splits_for(10 * len(points))
    rows = [(k, point.tolist(), "one") for k, point in enumerate(points)]
    got = vector_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    n_links = {r["vec_id"]: r["n_links"] for r in got.collect()}
    unit = vector_dedup.unit(points)
    expected = (unit @ unit.T >= 0.93).sum(1) - 1
    assert all(n_links[k] <= n for k, n in enumerate(expected))
    assert sum(n_links.values()) >= 0.95 * expected.sum() > 2000


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    points = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.1, base[:5]])
    rows = [(k, [float(x) for x in p], k % 2 if k < 60 else (k - 60) % 20 % 2) for k, p in enumerate(points)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [1.0], 1), (205, [], 1)]
    got = {r["vec_id"]: r for r in vector_dedup.linked_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    assert [got[k]["n_links"] for k in range(len(rows))] == (near.sum(1) - 1).tolist()
    assert all(got[k]["component_id"] == k and got[k]["n_links"] == 0 for k, *_ in odd)
    assert got[80]["component_id"] == 0 and not got[80]["kept"]


def test_token_counts_across_blocks(spark, tmp_path):
    sizes = [3, 0, 10, 1, 25, 0, 4]
    tokens = [t for n in sizes for t in [*range(1, n + 1), 99]] + [5, 6]
    np.array(tokens, "<u2").tofile(tmp_path / "a.tokens")
    (tmp_path / "b.tokens").touch()
    for block in (1, 4, 7, 1000):
        got = token_files.count_tokens(spark, str(tmp_path), separator=99, block_tokens=block).orderBy("place").collect()
        assert [r["n_tokens"] for r in got] == [*sizes, 2]


def test_documents_keep_their_token_counts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.RANKS_FILE), "rb") as file:
        ranks = file.read()
    docs = spark.createDataFrame([(1, "the the the"), (2, None), (3, ""), (4, " the")], "doc_id long, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in token_files.document_token_counts(docs, ranks).collect()}
    assert got == {1: 3, 2: 0, 3: 0, 4: 1}


def test_secrets_after_dotted_names_and_in_urls_are_candidates():
    # None of these is a real credential.
    for text, value in (('db.password = "Winter2024!"', "Winter2024!"), ("spring.datasource.password=Winter2024", "Winter2024"),
                        ("password        = Winter2024", "Winter2024"), ("see postgres://admin:S3cretPw99@host", "S3cretPw99"),
                        ("DATABASE_URL=postgres://administrator:S3cretPw99@host/db", "S3cretPw99")):
        assert value in [text[x["start"]:x["end"]] for x in secrets.candidates(text, None)]


def test_forest_tells_secrets_from_checksums(spark):
    # Neither value is a real credential.
    value = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 40)
    lead = F.when(F.col("id") % 2 == 0, "my token = ").otherwise("see commit ")
    rows = spark.range(400).select("id", F.concat(lead, value, F.lit(" and more")).alias("text"), F.lit("src").alias("path"),
                                   F.length(lead).alias("value_start"), (F.col("id") % 2 == 0).alias("is_secret"))
    model = secrets.train(rows.filter("id < 300"), trees=10)
    found = secrets.scan(rows.filter("id >= 300").withColumnRenamed("id", "doc_id"), model)
    assert found.filter("is_secret != (doc_id % 2 = 0)").isEmpty() and found.count() == 100


def test_secret_scan_without_findings_or_documents(spark):
    # The value is not a real credential.
    text = "password = Winter2024 " * 2000
    docs = spark.createDataFrame([(1, text, None, "x"), (1, text, None, "x"), (2, None, "a", "x"), (3, "", "a", "x")],
                                 "doc_id long, text string, path string, score string")
    nothing = docs.limit(0).selectExpr("text", "path", "1L AS value_start", "true AS is_secret")
    model = secrets.train(nothing)
    found = secrets.scan(docs, model).groupBy("doc_id", "is_secret").count().collect()
    assert model is None and [tuple(r) for r in found] == [(1, True, 4000)]
    assert secrets.scan(docs.limit(0), model).isEmpty()
