"""Pages, urls and vectors on small rows that the tests make up."""

from __future__ import annotations

import time

import numpy as np
from tripflow.llm import embedding_dedup, html_text, url_filter


def test_main_text_of_a_host(spark):
    page = (
        "<html><head><title>t</title><script>if (a</b>) x</script></head><body><nav>Home</nav><div class='cookie-notice'>Accept</div>"
        "<div class='post-{0}'><header>Site</header><h1>Title {0}</h1><p>Caf&eacute;\n  a<br>b <b>c</b><p>{1}</p>"
        "<div id=comments><p>First!</p></div></div><div class=more><p>Short</p></div><footer>(c)</footer></body>"
    )
    long = "words in a paragraph " * 20
    rows = [(i, f"http://h.example/{i}", page.format(i, long)) for i in range(3)] + [(7, None, None), (8, "x", ""), (9, "http://o.example", "plain &lt; text")]
    got = {r.page_id: r.text for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n\nCafé a b c\n\n{long.strip()}" for i in range(3)} | {7: "", 8: "", 9: "plain < text"}


def test_title_and_lead_beside_the_body_of_an_article():
    long = "words in a paragraph " * 20
    for outer, inner, more in [("article", "div", "<div class=share>Tell others</div>"), ("article", "section", ""), ("div", "div", "")]:
        body = f"<{inner} class=body><div><p>{long}</p></div><p>{long}</p></{inner}>"
        page = f"<body><nav>Home</nav><{outer} class=post><h1>Title</h1><p>Lead</p>{body}{more}</{outer}><div><p>Other</p></div><footer>(c)</footer></body>"
        assert html_text.Page(page).main_text(None) == "\n\n".join(["Title", "Lead", long.strip(), long.strip()])


def test_names_that_do_not_make_an_article_something_else():
    long = "words in a paragraph " * 20
    text, links = f"<h1>Title</h1><p>{long}</p>", "<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>"
    pages = [
        f"<body class='has-sidebar'><nav>{links}</nav>{text}</body>",
        f"<body><nav>{links}</nav><article class='post no-comments'>{text}</article></body>",
        f"<body><div class='category-social'>{text}</div><div class=footer>(c)</div></body>",
        f"<body><form><div id=menu>{links}</div><div class=x>{text}</div></form></body>",
        f"<body><header>Site</header><main><header><h1>Title</h1></header><p>{long}</p></main></body>",
        f"<body><header>Site</header><div class=post><header><h1>Title</h1></header><p>{long}</p></div></body>",
        f"<article>{text}<script>if (a > 1) b = 2",
        f"<body><div class=content>{text}<ol class=comment-list><li><article class=comment-body><p>{long * 4}</p></article></ol></div></body>",
    ]
    for page in pages:
        assert html_text.Page(page).main_text(None) == f"Title\n\n{long.strip()}", page
    section = f"<article>{text}<h2 id='related-work'>Related work</h2><p>{long}</p></article>"
    assert "\n\nRelated work\n\n" in html_text.Page(section).main_text(None)
    remarks = f"<body><article><h1>Title</h1><p>Short.</p></article><div id=comments><p>{long * 3}</p></div></body>"
    assert html_text.Page(remarks).main_text(None) == "Title\n\nShort."


def test_broken_pages_take_time_by_their_length():
    """Made-up pages that are deeply nested or never close what they open."""
    start = time.process_time()
    for page in ["<p" * 400_000, '<p "' * 100_000 + ">", "<!" * 400_000, "<div>x" * 50_000, "<b>" * 50_000 + "<p>a</b>" * 50_000, "<i>" * 50_000 + "</u>" * 50_000]:
        html_text.Page(page).main_text(None)
    assert time.process_time() - start < 30
    assert html_text.Page("<div>x" * 50_000).main_text(None).count("x") == 50_000


def test_less_than_signs_after_the_last_tag():
    for page, text in [("a < b and c <= d", "a < b and c <= d"), ("<p>x</p>1 < 2 <a href='", "x\n\n1 < 2"), ("a <3 b </di", "a <3 b"), ("a <!-- b", "a")]:
        assert html_text.Page(page).main_text(None) == text


def test_names_with_unknown_parts(spark):
    names = spark.createDataFrame([("zorvexcasino",), ("casinos",), ("qqpokerzzbets",), ("zzz",)], "name string")
    counts = spark.createDataFrame([("casino", 5), ("poker", 5), ("bets", 5)], "word string, n long")
    got = {r.name: r.words for r in url_filter.split_names(names, counts).collect()}
    assert got == {"zorvexcasino": ["zorvex", "casino"], "casinos": ["casino", "s"], "qqpokerzzbets": ["qq", "poker", "zz", "bets"], "zzz": ["zzz"]}


def test_rules_and_words_of_urls(spark):
    urls = ["HTTP://Example.ORG/es/1", "http://a.example.org/en/12?x", "http://b.org", "http://b.org/", "http://x.com/de/", "nothing", None]
    urls += [f"http://cheap{w}.example.net/en/{i}" for i, w in enumerate(["pills", "news", "pills"])] + [f"http://news{i}.example.net/" for i in range(20)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df).collect()}
    assert got[0] == ("example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][:3] == ("b.org", "", None) and got[3][2:] == ("org/", "allow") and got[4][2:] == ("com/de/", "block")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7][3] == "block" and got[12][3] == "allow"


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    x = np.repeat(centres, 8, axis=0) + rng.normal(scale=0.15, size=(480, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    got = {r.vec_id: r for r in embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(480)])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_vectors_of_several_lengths_in_one_batch(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0]), (3, [2.0, 4.0]), (4, [5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    assert {r.vec_id: r.component_id for r in embedding_dedup.similar_vectors(df).collect()} == {0: 0, 1: 1, 2: 1, 3: 0, 4: 4}


def test_many_equal_vectors_cost_no_comparisons(spark):
    """20,000 made-up copies, two near them, and one between the near ones and a stranger's group."""
    near, other = [1.0, 0.1, 0.0], [0.0, 0.0, 1.0]
    rows = [(i + 10, [2.0, 0.0, -0.0]) for i in range(20_000)] + [(5, near), (6, near), (40_000, other), (40_001, [0.0, -0.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(8)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.similar_vectors(df).collect()}
    assert len(got) == len(rows)
    assert got[5] == got[6] == got[10] == got[15_000] == (20_001, 5)
    assert got[40_000] == got[40_001] == (1, 40_000)
