import random

import pytest

from eventide.llm.html import extract_text, main_text

LONG = "A sentence of an article that goes on for a good while, as they do."


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("plain text", "plain text"),
    ("a < b and c", "a < b and c"),
    ("fish &amp; chips &#233; <b>bo</b>ld <a hre", "fish & chips é bold"),
    (f"<nav><ul><li>Home</li></ul></nav><article><h1>Title</h1><p>{LONG}<p>Yes.\n\n So </article><footer>{LONG}</footer>",
     f"Title {LONG} Yes. So"),
    ("<article><p>Tiny.</p></article><p>" + LONG, "Tiny."),
    (f"<div id=menu>x</div><div><p>{LONG}</p><p>Ok.</p></div><div class='post-comments'><p>{LONG}</p></div>", f"{LONG} Ok."),
    (f"<div><a href=a>One</a><br><a href=b>Two</a><br><a href=c>Three</a></div><div><p>{LONG}</p><p>{LONG}</p></div>",
     f"{LONG} {LONG}"),
    (f"<article><p>{LONG}<form>name <input></form><aside>ad</aside><script>if (a</p>b) x()</script></p><p>End</article>",
     f"{LONG} End"),
    (f"<article><p>{LONG}</p><div class=comments><article><p>Great!</p></article></div></article>", LONG),
    (f"<div class='elementor-widget-container'><p>{LONG}</p></div>", LONG),
    (f"<div class='content no-sidebar'><article><p>{LONG}</p></article></div>", LONG),
    (f"<div class=widget><ul><li>x<article><ul><li>{LONG}</li></ul><p>End</p></article>y</li></ul></div>", f"{LONG} End"),
    (f"<main><h1>Title</h1><div class=sidebar>x<article><p>{LONG}</p></article></div></main>", f"Title {LONG}"),
    (f"<div><p>{LONG}</p></div><div class=sidebar><article><p>Read more</p></article></div>", LONG),
    (f"<div><p>{LONG}</p></div><div class=related-posts><article><p>{LONG}</p></article></div>", LONG),
    (f"<div class=widget><div id=comments><article><p>{LONG}</p></article></div></div>", ""),
    (f"<div class=site-header><p>{LONG}</p></div><div><p>{LONG} Ok.</p></div>", f"{LONG} Ok."),
    (f"<article><section id=search-algorithms><h2 id=notice-period>Notice</h2><p>{LONG}</p></section>"
     f"<section id=search><h2 id=copyright>Copyright</h2><p>{LONG}</p></section></article>", f"Notice {LONG} Copyright {LONG}"),
    ("<nav><div>x</div><p>y</nav>z", "z"),
    ("<nav>never closed", ""),
])
def test_main_text(page, text):
    assert main_text(page) == text


def made_up_page(pick, root):
    """(html, text): an article between unnamed link lists, a named menu, an advert, a wordy footer and comments."""
    words = lambda n: " ".join(pick.choices(["river", "stone", "bread", "window", "&amp;", "sings", "under"], k=n))
    links = lambda: "<div>" + "".join(f"<a href='/{i}'>{pick.choice(['Home', 'News'])}</a><br>" for i in range(pick.randrange(2, 9))) + "</div>"
    blocks = [words(pick.randrange(20, 90)) + "." for _ in range(pick.randrange(2, 7))] + [words(2)]
    article = "".join(f"<p>{block}</p><script>x('{words(9)}')</script>" for block in blocks)
    page = (f"<body><nav>{links()}</nav>{links()}<div class=ad>{words(30)}</div><{root}><h1>Title</h1>{article}</{root}>{links()}"
            f"<div id=comments><p>{words(80)}</p></div><footer><p>{words(90)}</p></footer></body>")
    return page, " ".join(["Title", *blocks]).replace("&amp;", "&")


@pytest.mark.parametrize("root", ["article", "div"])
def test_articles_are_found_with_and_without_their_tag(root):
    pick = random.Random(7)
    for page, text in (made_up_page(pick, root) for _ in range(200)):
        assert main_text(page) == text


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, 3), (1, None, 3), (None, "<p>" + "word " * 50_000, 4)], "page_id long, html string, text int")
    rows = extract_text(pages).collect()
    assert sorted(len(r.text) for r in rows) == [0, 0, 249_999]
    assert extract_text(pages.limit(0)).count() == 0
