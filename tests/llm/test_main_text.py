"""Main text of invented pages: omitted end tags, names of parts, and text that a host's template repeats."""

from __future__ import annotations

import pytest

from lakelayer.llm import html_wrappers


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article class="post with-sidebar"><p>Story text</p></article>', "Story text"),
        ('<article><ul><li class="ad">Buy<li>Point</ul><p>Rest</p></article>', "Point\nRest"),
        ('<article><p>One<p class="share">Share<p>Two</p><p>Three</p></article>', "One\nTwo\nThree"),
        ('<article><section class="social-policy"><p>Law</p></section></article>', "Law"),
        ('<div class="sidebar"><article><p>In</p></article></div><aside>x</aside>', "In"),
        ('<div class=sidebar><article>Teaser</article></div><article>Real<div class="comment-list">c</div></article>', "Real"),
        ('<article>A <span class="ad">Buy</span>word <b>bold</b><br>x<table><tr><td>1<td>2<tr><td>3</table></article>', "A word bold x\n1\n2\n3"),
        ('<article><article class="comment">no</article>yes', "yes"),
        ('<body class="menu"><main>M<article>A</article></main>', "A"),
        ("<nav><ul><li>x</ul></nav><p>t", "t"),
        ("<article><dl><dt>a<dd class=notice>b<dt>c</dl></b></div>d &lt;e&gt;</article>", "a\nc\nd <e>"),
        ("plain", "plain"),
        ("", ""),
    ],
)
def test_single_pages(page, text):
    assert html_wrappers.main_text(page, [], set()) == text


def texts(spark, pages):
    frame = spark.createDataFrame([(k, url, page) for k, (url, page) in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_wrappers.extract_main_text(frame).orderBy("page_id").collect()]


def test_text_of_the_template_is_left_out(spark):
    """A notice under an unknown class goes if most pages have it; what repeats as content stays."""
    page = lambda story, notice: f'<article><h1>News</h1><p>{story}</p><div class="paywall-hint">{notice}</div><p>Same end</p></article>'
    stories = [f"Story number {k} with words of its own" for k in range(6)]
    pages = [("http://a.example/x", page(s, "Read on for money")) for s in stories]
    pages += [("http://b.example/x", page(s, f"Hint {k}")) for k, s in enumerate(stories)]
    # Copies of one page say nothing about the template.
    pages += [("http://c.example/x", page(stories[0], "Read on for money"))] * 5
    found = texts(spark, pages)
    assert found[:6] == [f"News\n{s}\nSame end" for s in stories]
    assert found[6:12] == [f"News\n{s}\nHint {k}\nSame end" for k, s in enumerate(stories)]
    assert found[12:] == [f"News\n{stories[0]}\nRead on for money\nSame end"] * 5


def test_pages_with_an_article_are_read_by_their_own_wrapper(spark):
    """A notice that one template repeats goes, though most pages of the host have their own text under that name."""
    stories = [f"Story number {k} with words of its own" for k in range(10)]
    news = [f'<article><h1>News</h1><p>{s}</p><div class="hint">Read on for money</div></article>' for s in stories[:4]]
    table = '<article><table><tr><td>{0}</table><ul><li>{0}</ul><pre>{0}</pre><div class="hint">About {0}</div></article>'
    found = texts(spark, [("http://a.example/x", page) for page in news + [table.format(s) for s in stories[4:]]])
    assert found[:4] == [f"News\n{s}" for s in stories[:4]]
    assert found[4:] == [f"{s}\n{s}\n{s}\nAbout {s}" for s in stories[4:]]


def test_a_host_with_many_streams_is_aligned_in_groups(spark, monkeypatch):
    monkeypatch.setattr(html_wrappers, "ALIGNED_TOGETHER", 4)
    parts = ["<h2>t</h2>", "<table><tr><td>1</table>", "<pre>c</pre>", "<blockquote>q</blockquote>", "<h3>u</h3>"]
    pages = []
    for k in range(32):
        extra = "".join(p for j, p in enumerate(parts) if k >> j & 1)
        pages.append(("http://a.example/x", f"<body><section><p>{'Text ' * 50}{k}</p>{extra}</section><ul><li>Link</ul></body>"))
    found = texts(spark, pages)
    assert all("Text" in text and "Link" not in text for text in found)


def test_repeated_groups_of_any_length_are_folded():
    group = [f"s{k}" for k in range(40)]
    assert html_wrappers.folded(["a", *group * 5, "b", "b"]) == ["a", *group, "b"]
