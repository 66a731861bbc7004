"""Test template-based and markup-based main text extraction on synthetic pages."""

from __future__ import annotations

from random import Random

import pytest

from starmill.llm.site_templates import extract_main_text
from tests.llm.corpus import collect_by_id, pages, random_paragraph

# HTML mapped to its expected main text. Each page is the only one on its host.
SINGLE_PAGES = {
    None: "",
    "": "",
    "just  text &amp; more": "just text & more",
    "<p>a &lt;b&gt; &#233;&#x1F332; &amp;amp; 1 < 2</p>": "a <b> é🌲 &amp; 1 < 2",
    "<P>un<b>bro</b>ken\n\t word</P><p>next<br>line<p>open": "unbroken word next line open",
    "<title>T</title><style>p{}</style><script>a='</p>'</script><!-- <p>c</p> -->x": "x",
    "<p title='a>b'>quoted</p></div></span><p>after</p><script>never closed": "quoted after",
    "<header>H</header><nav>N</nav><p>body</p><aside>A</aside><footer>F</footer>": "body",
    "<div class='ad'>A</div><div id=comments><p>C</p></div><div class=load>B</div>": "B",
    "<div>outside</div><article><h1>Title</h1><p><b>one<br><p>two</article>end": "Title one two",
    "<article><header><h1>T</h1><p>by X</p></header><p>a <span class=ad>A</span>b": "T a b",
    "<article>story</article><section class='comments'><article>rude</article></section>": "story",
    "<body class='sidebar'><div class='has-sidebar'>B</div><form>name<input></form>": "B",
    "<form><div>menu</div><main><p>whole page in a form</p></main></form>": "whole page in a form",
    "<ul><li class=nav>menu<li>item</ul><div hidden>no</div><p role=alert>no<div>yes": "item yes",
    "<div>" * 5_000 + "deep": "deep",
    "<p>word</p>" * 50_000: " ".join(["word"] * 50_000),
}


def make_non_semantic_page(main_text: str) -> str:
    return (
        "<div><div><a href='/'>Home</a></div><div>Our shop</div></div>"
        f"<div><div>{main_text}</div><div>Thanks for reading.</div></div><div>Since 1999</div>"
    )


def test_extracts_single_page_text_using_markup_only(spark):
    rows = [(i, f"https://site{i}.test/", html) for i, html in enumerate(SINGLE_PAGES)]
    actual = collect_by_id(extract_main_text(pages(spark, rows)))
    for page_id, url, html in rows:
        assert actual[page_id] == (url, SINGLE_PAGES[html], len(SINGLE_PAGES[html]), 0)


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_boilerplate_removal_is_scoped_to_host(request, session):
    main_texts = [random_paragraph(Random(i), 12) for i in range(60)]
    rows = [
        (i, f"http://Shop.test/{i}", make_non_semantic_page(main_texts[i]))
        for i in range(60)
    ]
    rows += [
        (100 + i, f"http://shop.test/0?{i}", make_non_semantic_page(main_texts[0]))
        for i in range(60)
    ]
    standalone_pages = [
        (200, "http://other.test/"),
        (201, None),
        (202, "no host"),
        (None, None),
    ]
    rows += [
        (page_id, url, make_non_semantic_page(str(page_id)))
        for page_id, url in standalone_pages
    ] + [rows[1]]

    actual = collect_by_id(
        extract_main_text(pages(request.getfixturevalue(session), rows))
    )
    assert [actual[i][1] for i in range(60)] == main_texts and actual[0][3] == 4
    assert actual[100][1] == main_texts[0]
    for page_id, _ in standalone_pages:
        assert (
            actual[page_id][1]
            == f"Home Our shop {page_id} Thanks for reading. Since 1999"
        )


def test_removes_article_text_only_if_repeated_on_nearly_all_pages(spark):
    def make_lines(page_id: int) -> list[str]:
        return [f"Story {page_id}.", *["A popular quotation."] * (page_id % 2)]

    rows = [
        (
            i,
            "http://news.test/",
            f"<article><p>{'<p>'.join(make_lines(i))}<p>Tell a friend.</article>",
        )
        for i in range(20)
    ]
    actual = collect_by_id(extract_main_text(pages(spark, rows)))
    assert [actual[i][1] for i in range(20)] == [
        " ".join(make_lines(i)) for i in range(20)
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
