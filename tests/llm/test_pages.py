"""Web page operators: archives, main text and block lists."""

from __future__ import annotations

import hashlib
from datetime import datetime

from marquee.llm import html_text, url_filters, warc

ARTICLE = "<article><h1>Title  here</h1><p>First &amp; <b>bold</b>\n words of a story.<br>More.<p>Second part of the story.</article>"
PAGE = (
    "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home page</a></nav><div class='ad'>Buy things now</div>"
    + ARTICLE
    + "<section class='comments'><p>First comment by a reader</p></section><form><p>Sign up</p></form><footer>&copy; someone</footer></body></html>"
)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>café\r\n\r\nWARC/1.1</p>" * 9
    html = [long, "short", None, long, "short", "", "x" * 300_000, long]
    pages = spark.createDataFrame([(i + 1, f"http://a.b/{i}\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages.repartition(3), f"file://{tmp_path}/a", "2024-01-01T00:00:00Z")
    records = warc.read_archives(spark, f"file://{tmp_path}/a")
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in records.where("record_type = 'response'").collect()} == {
        i + 1: h or "" for i, h in enumerate(html) if i not in (3, 7)
    }
    for r in warc.payload_summary(records).collect():
        raw = (html[r["page_id"] - 1] or "").encode()
        refers = 1 if r["page_id"] in (4, 8) else None
        assert tuple(r)[1:] == (len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if refers else "response", refers)


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "u", None), (3, "u", ""), (4, "u", "<p>")], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(pages, html_text.train(pages)).collect()}
    text = "Title here\nFirst & bold words of a story. More.\nSecond part of the story."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_hidden_parts_end_where_they_should():
    def shown(page):
        return " ".join("".join(part.raw if isinstance(part, html_text.Text) else " " for part in html_text.read_page(page)).split())

    assert shown("<div class='layout has-sidebar'><p>Story</div>") == shown("<div class=no-sidebar>Story</div>") == "Story"
    assert shown("<div class='page sidebar'>Intro <article>Story</article></div> end") == "Intro Story end"
    assert shown("<div class=comments><article class=comment>Reply</article></div>Story") == "Story"
    assert shown("<p class='notice'>Note<p>Story") == shown("<div><p class=notice>Note</div>Story") == "Story"
    assert shown("<ul><li class=ad>Buy<li>Story</ul>") == shown("<div><section class=ad>Buy <b>now</div>Story") == "Story"
    assert shown("<div class=ad>Buy<div>more</div>now</div>Story") == shown("<head><title>T</title><body>Story") == "Story"


def test_best_stretch_is_the_highest_sum():
    scores = [1.0, -3.0, 2.0, -0.5, 4.0, -9.0, 5.0]
    start, end = html_text.best_stretch(scores)
    assert sum(scores[start:end]) == max(sum(scores[a:b]) for a in range(7) for b in range(a + 1, 8)) and html_text.best_stretch([-1.0]) == (0, 0)


def test_block_lists_as_of_the_fetch(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = spark.createDataFrame(
        [("l", "Example.com", day(2), True), ("l", "example.com", day(5), False), ("l", "example.com", day(9), True), ("m", "other.org/ads/", day(1), True),
         ("m", "deep.org/a/b/c/d", day(1), True), (None, None, None, None)],
        "list_name string, pattern string, changed_at timestamp, listed boolean",
    )
    cases = [
        ("http://example.com/", 1, []), ("http://a.EXAMPLE.com:80/x", 2, ["l"]), ("http://example.com", 5, []), ("https://u@example.com./", 9, ["l"]),
        ("http://notexample.com/", 3, []), ("http://other.org/ads/x?y", 3, ["m"]), ("http://other.org/news", 3, []), (None, 3, []), ("nonsense", 3, []),
        ("http://www.deep.org/a/b/c/d/e?f", 3, ["m"]), ("http://deep.org/a/b/c", 3, []),
    ]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(cases)], "page_id long, url string, fetched_at timestamp")
    found = {r["page_id"]: (r["blocked"], r["lists"]) for r in url_filters.filter_captures(captures, changes).collect()}
    assert found == {i: (bool(lists), lists) for i, (_, _, lists) in enumerate(cases)}
