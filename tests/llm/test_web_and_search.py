"""Page texts, URL verdicts and vector search on small rows built here."""

from __future__ import annotations

import random

from starloom.llm.inner_product_search import integer_vectors, top_inner_products
from starloom.llm.main_text import extract_main_text, main_text
from starloom.llm.url_filter import Rule, judge_urls

LONG = "This is a long paragraph of the article, and it has many of the words that are in all texts."


def test_marked_article_keeps_its_short_blocks():
    page = f"""<title>T</title><nav><a href=/>Home</a></nav><div class="cookie-notice">{LONG}</div>
      <article><h1>Fish &amp; chips</h1><p>Short.<p>{LONG}<br>More&nbsp;text.<aside>{LONG}</aside><script>var a = "</p>";</script>
      <form><p>Name</form></article><section id="comments"><p>{LONG}</section><footer>&copy; x</footer>"""
    assert main_text(page) == f"Fish & chips\nShort.\n{LONG} More text."


def test_page_without_marks_uses_neighbours():
    page = f"<ul><li><a>One</a><li><a>Two</a></ul><div>Heading</div><div>{LONG}</div><div>Short.</div><div>{LONG}</div>"
    assert main_text(page) == f"Heading\n{LONG}\nShort.\n{LONG}"


def test_names_that_only_mention_a_sidebar_or_comments_keep_the_text():
    for page in (f'<body class="no-sidebar"><p>{LONG}</body>', f'<html class="has-navbar"><body class="has-sidebar"><p>{LONG}',
                 f'<article class="post comments-open"><p>{LONG}</article>', f'<div class="layout with-sidebar"><p>{LONG}</div>'):
        assert main_text(page) == LONG
    for name in ("sidebar", "site-footer", "cookie-notice", "related-posts", "x comments-area", "widget_2"):
        assert main_text(f'<body class="no-sidebar"><div class="{name}"><p>{LONG}</div><p>{LONG}') == LONG


def test_page_in_a_language_without_known_stop_words_keeps_its_paragraphs():
    russian = "Это длинный абзац статьи, в котором достаточно слов, чтобы его можно было принять за связный текст."
    chinese = "这是文章中的一个很长的段落，" * 8
    for text in (russian, chinese):
        assert main_text(f"<ul><li><a>{text}</a></ul><p>{text}<p>{text}<p>{LONG}") == f"{text}\n{text}\n{LONG}"
    polish = "To jest długi akapit artykułu, który ma dość słów, żeby można go było uznać za zwykły tekst strony."
    assert main_text(f"<p>{polish}<p>{polish}") == f"{polish}\n{polish}"
    assert main_text(f"<p>{LONG}<p>{LONG}<p>{'Keyword ' * 12}") == f"{LONG}\n{LONG}"


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (1, "u", "", 1), (2, "u", "<p>", 1), (3, "u", "<article>a <!-- x", 1)],
                                  "page_id long, url string, html string, text int")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()) == [(1, "", 0), (1, "", 0), (2, "", 0), (3, "a", 1)]


def test_url_rules_and_templates(spark):
    urls = ["http://A.org/x", "http://b.example.org/es/1?q", "http://example.org/en/12", "http://example.org", None, "no scheme"]
    urls += [f"http://shop.com/de/{i}" for i in range(40)] + ["http://shop.com/it/1", "http://other.net/it/1#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert [rows[i] for i in range(6)] == [
        ("a.org", "/x", "org/", "allow"), ("b.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "", None, rows[3][3]),
        ("", "", None, rows[4][3]), ("", "", None, rows[5][3])]
    assert rows[len(urls) - 2] == ("shop.com", "/it/1", None, "block")


def test_url_templates_look_at_the_whole_path(spark):
    deep = "http://a.com/a/b/c/d/e/f"
    urls = [f"{deep}/bad/x{i}" for i in range(30)] + [f"{deep}/good/x{i}" for i in range(30)] + [f"{deep}/good/y", f"{deep}/bad/y"]
    rules = [Rule("block", "a.com", "/a/b/c/d/e/f/bad/x"), Rule("allow", "a.com", "/a/b/c/d/e/f/good/x")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.path.split("/")[-2]: r.verdict for r in rows if r.rule is None} == {"good": "allow", "bad": "block"}


def test_quotes_inside_unquoted_attributes_and_linked_paragraphs():
    page = "<article><p title=it's>Hello there</p><p>Don't go</p><p><a href=x>A linked line</a></p><p>end</p></article>"
    assert main_text(page) == "Hello there\nDon't go\nA linked line\nend"


def test_search_equals_a_comparison_of_all_pairs(spark):
    chance = random.Random(1)
    rows = [(i, [chance.choice([-1.0, -0.5, 0.25, 1.0]) * (i % 7) for _ in range(6)]) for i in range(300)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (None, [1.0] * 6)]
    vectors = integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), 256, "vec_id", "embedding")
    got = top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)
    want = []
    for q, v in rows[::50]:
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(v, w)), i) for i, w in rows if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got.collect())) == want
    assert top_inner_products(vectors.limit(0), vectors.limit(0), 5).count() == 0
