"""Main text of made-up pages: plain articles, pages without article elements, and broken markup."""

from __future__ import annotations

import random

import pytest

from eventlens.llm.page_text import extract_text, main_text
from eventlens.llm.page_trees import PAGES, match, merge, parse, tree

SCHEMA = "page_id long, url string, html string, text string, host int, wrapper int"


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("plain &lt; text", "plain < text"),
    ("<p>a<p>b <b>c</b>d<br>e  \n f</p>g", "a\n\nb cd e f\n\ng"),
    ("<nav>x</nav><article><h1>T &amp; t</h1><p>1 < 2</p><aside>x</aside></article><p>y</p>", "T & t\n\n1 < 2"),
    ("<main><header>Title</header><p>a</p><div class='user-comments'><article>x</article></div></main>", "Title\n\na"),
    ("<article><p>a</p><article>a comment</article></article>", "a"),
    ("<div id=topAd class=ad>x<article class='with-sidebar'><p>a<script>'</p>'</script>b</article>", "ab"),
    ("<header>x</header><form>x</form><div class=cookie-notice>x</div><div title='a > b'>a</div><footer>x", "a"),
    ("<a title=it's>a</a> <i class=\"x>b</i><!-- <p> --> c<style>x", "a b c"),
    ("<table><tr><td>a<td>b<tr><td>c</table>d &am", "a b\n\nc\n\nd &am"),
    ("<ul><li>a<li>b</ul><svg/><select><option>x</select>c<div", "a\n\nb\n\nc"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>" * 3000 + "end", "deep\n\nend"),
])
def test_single_pages(page, text):
    assert main_text(page) == text


def test_trees_are_aligned_in_order():
    left, right = (tree([parse(x)[0]]) for x in ("<h1>a</h1><p>b</p><div>c</div>", "<h1>a</h1><div>d</div><p>b</p>"))
    # Root, heading and one of the two crossing blocks, each with its text.
    assert match(left, right)[0] == 5
    assert merge(left, right)[PAGES] == 2 and len(merge(left, right)[-1]) == 3


def test_template_is_what_pages_of_a_host_share(spark):
    random.seed(4)
    prose = lambda: " ".join(random.choice(["one", "two", "three", "four"]) + str(random.random()) for _ in range(30))
    rows, expected = [], {}
    for i in range(60):
        body = [prose() for _ in range(random.choice([1, 2, 5]))]
        paragraphs = "".join(f"<p>{x}</p>" for x in body)
        links = "".join(f"<li><a href=/{x}>{prose()}</a></li>" for x in range(3))
        # The first host repeats a line on top and a plea below, with no telling names; the second has one page.
        if i < 50:
            url, page = f"https://a.example/{i}", (f"<div><b>The Daily</b></div><ul>{links}</ul><div class=p{i}>{paragraphs}"
                                                   "<div>Write to us!</div></div>")
        elif i == 50:
            url, page = "http://user@B.example:80", f"<div>The Daily</div>{paragraphs}"
            body = ["The Daily", *body]
        else:
            # Copies of one page are content, though all of the host's pages have them.
            url, page, body = "//c.example" if i > 58 else "http://c.example/x", "<p>same</p><p>text</p>", ["same", "text"]
        rows.append((i, url, page, "x", 1, 2))
        expected[i] = "\n\n".join(body)
    rows += [(None, None, None, None, None, None), (100, None, "<p>a", None, None, None), rows[0]]
    expected |= {None: "", 100: "a"}
    found = extract_text(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    assert [(r.id, r.text) for r in found if r.text != expected[r.id]] == []
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_pages_keep_all_text(spark):
    page = "<article>" + "".join(f"<h2 class=c{i}x{'y' * (i % 50)}>{i}</h2><p>text</p>" for i in range(30000))
    rows = [(i, "http://a.example/", page, None, None, None) for i in range(6)]
    assert {r.text.count("\n\n") for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()} == {59999}
