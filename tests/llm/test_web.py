"""Page text and URL lists, on made-up pages."""

from __future__ import annotations

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.html_text import extract_text, main_text
from loanlens.llm.url_filter import FIRST_RATE, Bloom, Cascade, judge_urls

ARTICLE = "<h1>A  title</h1><p>First <b>bold</b> &amp; plain\n text.</p><p>Second one<br>goes on.<ul><li>Item<li>Next</ul>"
TEXT = "A title\nFirst bold & plain text.\nSecond one goes on.\nItem\nNext"
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_article_without_its_surroundings():
    page = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a='</p>'</script></head><body>"
        "<header>Site</header><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
        "<div id=page><article>%s<div class='ad banner'>Buy this now, it is very cheap today.</div></article>"
        "<aside>Other stories</aside></div><form>Name <input></form><section id='comments'><p>%s</p></section>"
        "<footer>&copy; Site</footer></body></html>"
    )
    assert main_text(page % (ARTICLE, "I liked this article very much. " * 50)) == TEXT
    assert main_text((page % (ARTICLE, ""))[:-30]) == TEXT  # cut off in the footer


def test_wrappers_named_like_surroundings_keep_their_article():
    story = "".join(f"<p>Paragraph {i} tells the story in plain words and at some length.</p>" for i in range(6))
    want = main_text(f"<body><div>{story}</div></body>")
    assert want.count("\n") == 5
    remarks = "<div id=comments><p>%s</p></div>" % ("I liked this article very much. " * 50)
    for start, end in [
        ("<form id=aspnetForm><div>", "</div></form>"), ("<div class=content-sidebar-wrap>", "</div>"), ("<div class=has-sidebar><div>", "</div></div>"),
        ("<article class='post tag-newsletter'>", "</article>"), ("<form><div class='page has-sidebar'>", "</div></form>"),
    ]:
        for rest in ("", remarks, "<div class=sidebar><p>Another short story.</p></div>"):
            assert main_text(f"<body><nav>Home</nav>{start}{story}{end}{rest}</body>") == want
            assert main_text(f"<body>{start}{story}{rest}{end}</body>") == want
    assert main_text("<body><div class=ad>An advert that is longer than the article.</div><article><p>Short.</p></article></body>") == "Short."


def test_article_in_several_parts():
    def part(name: str, more: str) -> str:
        return "".join(f"<p>{name} {i} tells the story in plain words{more}.</p>" for i in range(10))

    links = "<ul>" + "".join(f"<li><a href='/{i}'>Another story with a long title {i}</a></li>" for i in range(9)) + "</ul>"
    one, two = part("One", " and at some length"), part("Two", "")
    want = [x for x in (one + two).replace("<p>", "").split("</p>") if x]
    for around in ("%s", "<div>%s</div>", links + "%s" + links):
        assert main_text("<body>" + around % f"<div>{one}</div><div>{two}</div>" + "</body>").split("\n") == want
        assert main_text("<body>" + around % f"<h1>Title</h1>\n<div>{one}</div>" + "</body>").split("\n") == ["Title", *want[:10]]
    page = f"<body><h1>Title</h1><div>{one}</div><h2>More</h2><ul><li>Item</ul>{links}<section>{two}</section></body>"
    assert main_text(page).split("\n") == ["Title", *want[:10], "More", "Item", *want[10:]]


def test_markup_that_is_not_closed():
    assert main_text("<body><article><p><b>One<br><p>Two<p>Three</article><footer>x</footer>") == "One\nTwo\nThree"
    assert main_text("plain text") == "plain text"
    assert main_text("<p>" + "<b>" * 5000 + "deep") == "deep"
    assert main_text("<body><nav><a>Home</a></nav></body>") == ""
    assert main_text("</p></div><!-- a --><p>x") == "x"


def test_long_lists_of_links_lose_against_text():
    links = "".join(f"<li><a href='/{i}'>Another story with a long title {i}</a></li>" for i in range(30))
    story = "".join(f"<p>Paragraph {i} tells the story in plain words and at some length.</p>" for i in range(6))
    text = main_text(f"<body><div><ul>{links}</ul></div><div>{story}</div></body>")
    assert text.startswith("Paragraph 0") and "Another story" not in text


STORY = "".join(f"<p>Paragraph {i} tells the story in plain words and at some length.</p>" for i in range(6))


@pytest.mark.parametrize("page", [
    "<header><h1><a href=/>Site</a></h1></header><article><header class='entry-header'><h1>Title</h1></header>%s</article>",
    "<div class=post><header class=entry-header><h1>Title</h1></header><div class=entry>%s</div></div>",
    "<header><h1>Site</h1></header><div><h1>Title</h1>%s</div>",
    "<header>Site</header><div class=header>Site</div><main><h1 class=header>Title</h1>%s</main>",
    "<nav>Menu</nav><div class=post><div class='post-header'><h1>Title</h1></div>%s</div>",
    "<div id=page><header><h2>Site</h2></header><h1 id=search>Title</h1>%s</div>",
])
def test_titles_stay_and_page_headers_go(page):
    more = "<h2 id='related-work'>Related work</h2><p id=comments>The story goes on for some more words here.</p>"
    want = ["Title", *STORY.replace("<p>", "").split("</p>")[:-1], "Related work", "The story goes on for some more words here."]
    assert main_text(f"<body>{page % (STORY + more)}<footer>End</footer></body>").split("\n") == want


@pytest.mark.parametrize("piece", ["<a ", "<b><i></x>", "<b>", "<h1>", "<b><h1></h1>", "<!-- ", "<div>", "</a ", "<header>x", "<li>"])
def test_time_grows_with_the_size_of_malformed_pages(piece):
    page = "<p><div>" + piece * (400_000 // len(piece))
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 10  # minutes where time grows with the square


def test_very_long_hosts_are_judged(spark):
    urls = ["http://" + "a." * 500_000 + "net/x", "http://" + "." * 1_000_000, "http://" + "x" * 1_000_000 + ".org/fr/" + "y/" * 500_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id: r.rule for r in judge_urls(pages, RULES).collect()} == {0: "net/", 1: None, 2: "org/fr/"}


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, f"<article>{ARTICLE}</article>", "x")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "", 2: "", 3: TEXT}
    assert extract_text(pages.limit(0)).columns == ["page_id", "text"]


@settings(max_examples=100, deadline=None)
@given(st.sets(st.text(max_size=3), max_size=60), st.sets(st.text(max_size=3), max_size=300))
def test_cascade_is_exact(listed, others):
    for rate in (0.5, FIRST_RATE):
        cascade = Cascade(Bloom(listed, rate, 0), listed, others - listed)
        assert all(k in cascade for k in listed) and not any(k in cascade for k in others - listed)


def plain_verdict(url: str | None) -> tuple:
    """Judge one URL by reading the rules one after another."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min(rest.find(c) % (len(rest) + 1) for c in "/?#")
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (("." + host).endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES.get(rule, "allow")


def test_verdicts_match_plain_rules(spark):
    rng = random.Random(6)
    hosts = ["net", "a.net", "example.net", "www.Example.NET", "myexample.net", "example.com", "x.example.com", "org", "b.org", "borg", "", "a..net", "ÄÖ.net"]
    paths = ["", "/", "/en", "/en/", "/en/a?b=/de/", "/de/x", "/fr/#/", "/fr", "?q=://net/", "#a", "/de/\n"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(600)] + [None, "", "net/", "no scheme.net/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string").repartition(4)
    for r in judge_urls(pages, RULES).collect():
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(urls[r.page_id]), urls[r.page_id]
    assert judge_urls(pages.limit(0), RULES).count() == 0
