"""Web pages, tool calls and vectors; all rows are made up for the tests."""

import json

import numpy as np

from marketlens.llm.main_text import extract, fit_weights, main_text
from marketlens.llm.tool_calls import link_tool_calls
from marketlens.llm.vector_search import nearest_vectors

PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
<div class="site-header">Top <a href="x">menu</a></div><div id="cookie-notice">We use cookies</div>
<div class="content"><h1>Title &amp; more</h1><p>First <b>bo</b>ld
  text here.</p><div class="ad">Buy now</div><p>Second<br>part goes on.</p><ul><li>item</li></ul></div>
<div class="comments"><p>I liked this a lot</p></div><footer>&copy; us</footer></body></html>"""


def test_main_text(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    weights = fit_weights(pages)
    assert extract(PAGE, weights) == "Title & more First bold text here. Second part goes on. item"
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "<p>Only <b"), (4, "<!-- x"), (5, "a < b")], "page_id long, html string")
    found = {r.page_id: r.text for r in odd.select("page_id", main_text("html", weights).alias("text")).collect()}
    assert found[1] == found[2] == found[4] == ""
    assert found[3].startswith("Only") and found[5] == "a < b"
    assert extract(PAGE, fit_weights(pages.limit(0))).startswith("Title & more")


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, "b", 1, "add", '{"y": {"$ref": "a"}, "x": 1}'), (1, "a", 2, "add", '{"x": 2}'), (1, "a", 2, "add", '{"x": 2}'),
        (1, "c", 3, "add", '{"x": "two", "z": 0}'), (1, "d", 4, "none", "[1]"), (1, "e", 5, "add", None),
        (1, "f", 6, "add", '{"x": 1, "y": {"$ref": "g"}}'), (1, "g", 7, "add", '{"x": 1, "y": {"$ref": "f"}}'),
        (None, "h", 1, "add", "{}"), (2, None, 1, "add", "{}"),
    ]
    frame = spark.createDataFrame(calls, "conv_id long, call_id string, turn int, tool string, arguments string").selectExpr("*", "1 AS level")
    results = spark.createDataFrame([(1, "a", 3, 'say "4"\n'), (1, "a", 9, "late"), (1, "x", 1, "none")], "conv_id long, call_id string, turn int, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "object", False)], "tool string, parameter string, type string, required boolean")
    found = {r.call_id: r for r in link_tool_calls(frame, results, schemas).collect()}
    assert set(found) == set("abcdefg")
    assert found["a"].position < found["b"].position and found["a"].valid and found["b"].valid
    assert found["c"].problems == ["not integer x", "unknown z"]
    assert found["d"].problems == ["unreadable arguments", "unknown tool"]
    assert "unreadable arguments" in found["e"].problems
    assert found["f"].problems == found["g"].problems == ["circular reference"]
    for row in found.values():
        message = json.loads(row.message)
        assert row.message == json.dumps(message, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert json.loads(found["a"].message) == {"arguments": {"x": 2}, "id": "a", "result": 'say "4"\n', "tool": "add"}
    assert link_tool_calls(frame.limit(0), results, schemas).count() == 0


def test_nearest_vectors(spark):
    x = np.random.default_rng(5).normal(size=(3000, 16))
    x[100:700] = x[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS rank")
    queries = vectors.where("vec_id % 20 = 0")
    found = nearest_vectors(vectors, queries, 20).collect()
    hits = 0
    for q in range(0, 3000, 20):
        scores = (x * x[q]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == list(range(1, 21))
        assert all(abs(s - scores[v]) < 1e-9 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(best))
    assert hits / (150 * 20) >= 0.9
    assert nearest_vectors(vectors.limit(0), queries, 20).count() == 0
    assert nearest_vectors(vectors.where("vec_id < 3"), queries.where("vec_id = 0"), 20).count() == 2
