"""Main text of pages made up for the test, from templates that no page was learned from."""

import random

import pytest

from linkdex.llm.main_text import extract_main_text, fit_block_tree, text_blocks
from tests.llm.conftest import prose


def built(seed: int) -> tuple[str, str]:
    """A page and its main text."""
    r = random.Random(seed)
    paragraphs = [prose((seed, i), r.choice([1, 3, 12, 60, 400])) + "." for i in range(r.randint(1, 9))]
    body = "".join(f"<p>{p}" + "</p>" * r.randint(0, 1) for p in paragraphs[1:])
    links = "".join(f"<li><a href='/{i}'>{prose(i, r.randint(1, 4))}</a>" for i in range(r.randint(2, 9)))
    before = r.choice(
        [f"<nav><ul>{links}</ul></nav>", f"<div class='top-menu'>{links}</div>", f"<header><p>{prose(1, 9)}</header>", ""]
    )
    inside = r.choice(
        ["", f"<aside><p>{prose(2, 80)}</p></aside>", f"<div class='ad'>{prose(3, 30)}</div>", f"<script>x='<p>{prose(4, 9)}'</script>"]
    )
    after = r.choice(
        [
            f"<footer>{prose(5, 40)}</footer>",
            f"<section id='comments'><h2>{prose(6, 1)}</h2><article><p>{prose(7, 70)}</p></article></section>",
            f"<form><p>{prose(8, 12)}</p><input><textarea>{prose(9, 50)}</textarea></form>",
            "",
        ]
    )
    tag = r.choice(["article", "main"])
    page = f"<!doctype html><title>x</title><body>{before}<{tag}><h1>{paragraphs[0]}</h1>{inside}{body}</{tag}>{after}"
    return page, "\n".join(paragraphs)


def test_unseen_templates(spark):
    pages = [(i, *built(i)) for i in range(200)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id int, html string, wanted string"))
    wrong = [r.page_id for r in got.collect() if r.text != r.wanted]
    assert len(wrong) <= 4, wrong


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("a &lt;b&gt; &amp;amp; caf&eacute;&#33; &am", ["a <b> &amp; café! &am"]),
        ("<p>one\n <b>t</b>wo<br>three<!-- <p> -->four</p>&nbsp;<p></p>", ["one two threefour"]),
        ("1 < 2 <p title='a>b'>x<a href=", ["1 < 2", "x"]),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>", ["a", "b", "c"]),
        ("x<script>var t='</p>';", ["x"]),
        ("</div></p>x<title>no", ["x"]),
        ("<" * 50_000 + "<div>" * 50_000 + "</p>" * 50_000 + "x", ["<" * 50_000, "x"]),
    ],
)
def test_blocks(page, blocks):
    assert [text for text, _ in text_blocks(page)] == blocks


def test_odd_pages(spark):
    long = "<article>" + f"<p>{prose(1, 20)}</p>" * 20_000 + "</article>"
    rows = [(1, None), (2, ""), (3, "   "), (4, "<nav>x</nav>"), (5, long), (5, long), (None, "<main><p>y</main>")]
    df = spark.createDataFrame([(*r, "old", 7) for r in rows], "page_id int, html string, text string, words int")
    got = extract_main_text(df, tree=fit_block_tree())
    assert got.columns == ["page_id", "html", "text", "words"]
    found = [(r.page_id, r.text) for r in got.collect()]
    whole = "\n".join([prose(1, 20)] * 20_000)
    assert found == [(1, ""), (2, ""), (3, ""), (4, ""), (5, whole), (5, whole), (None, "y")]
    assert extract_main_text(df.limit(0)).collect() == []
