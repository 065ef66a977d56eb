"""Test that articles are extracted exactly from synthetic sites, with no boilerplate."""

from __future__ import annotations

import html

import pytest

from loadcast.llm.html_extraction import (
    Template,
    extract_main_text,
    hash_class_placements,
)
from loadcast.llm.html_outline import Outline
from loadcast.session import small_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    in_document_order,
    generate_text,
    with_conflicting_columns,
)


def make_sentence(seed: int, n_words: int) -> str:
    return generate_text(seed, n_words, n_words)


def make_article(page: int) -> list[str]:
    """Return the headline and paragraphs of a page's article.

    Some articles are shorter than any comment, some are duplicates, and some share a paragraph.
    """
    seed = 1000 * (page if page % 4 else 4)
    paragraphs = [
        make_sentence(seed + n, 60) for n in range(1, seed // 1000 % 5 + 1)
    ] or ["A & B."]
    return [
        make_sentence(seed, 5),
        *paragraphs,
        *["A line that many articles have."] * (page % 3 > 0),
    ]


def make_non_semantic_page(page: int) -> str:
    """Build a page without semantic markup, so extraction must rely on the site template."""
    headline, *paragraphs = map(html.escape, make_article(page))
    links = "".join(
        f'<li><a href="/{n}">{make_sentence(page * 9 + n, 4)}</a>' for n in range(3)
    )
    comments = "".join(
        f'<div class="q"><div class="w">{make_sentence(-page - n, 2)}</div>'
        f'<p>{make_sentence(page * 77 + n, 30)}</p><div class="r">Reply</div></div>'
        for n in range(page % 4)
    )
    banner = f'<div class="z"><p>{make_sentence(5, 400)}</p><p>Accept</p></div>' * (
        page % 5 > 0
    )
    return f"""<html><body class="page-{page}">{banner}
        <div class="a"><ul>{links}</ul></div>
        <div class="b"><h1>{headline}</h1><div class="c">
            <div class="d">{make_sentence(page % 2 + 6, 12)}</div>
            {"".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)}
            <p>Support our work by telling a friend.</p><ul class="e">{links}</ul>
        </div></div>
        <div class="f">{comments}</div><div class="g"><p>{make_sentence(8, 90)}</p></div>"""


def extract_without_template(source: str) -> str:
    return "\n".join(block.text for block in Template(None).article(Outline(source)))


def test_extracts_articles_from_non_semantic_pages_and_edge_cases(either):
    pages = [
        (
            f"https://{'user@News.Example:8080' if n % 2 else 'news.example'}/{n}",
            make_non_semantic_page(n),
        )
        for n in range(40)
    ]
    expected = ["\n".join(make_article(n)) for n in range(40)]
    long_article = [make_sentence(n, 50) for n in range(3000)]
    edge_cases = {
        ("https://news.example/null", None): "",
        ("https://news.example/empty", ""): "",
        ("https://long.example/", "<p>".join(long_article)): "\n".join(long_article),
        (None, "<nav>Menu</nav><p>No address.</p>"): "No address.",
        ("not a url", "Bare text"): "Bare text",
        **{
            (
                f"http://copies.example/{n}",
                f"<!-- {n} --><div><p>Same<p>story</div>",
            ): "Same\nstory"
            for n in range(8)
        },
    }
    rows = [(n, *page) for n, page in enumerate([*pages, *edge_cases])]
    df = small_table(either, [*rows, rows[-1]], "page_id long, url string, html string")
    result = extract_main_text(with_conflicting_columns(df))
    actual = in_document_order(result, "page_id")
    assert set(CONFLICTING_COLUMNS) < set(result.columns)
    assert [row["text"] for row in actual] == [
        *expected,
        *edge_cases.values(),
        "Same\nstory",
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in actual)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;\n\t b&nbsp;&#x1F642; &lt;i&gt; &amp;amp;", "a & b 🙂 <i> &amp;"),
        ("<p>un<b>brok</b>en<br>next<P>third</p></p></div>", "unbroken\nnext\nthird"),
        (
            '<title>T</title><script>var t="</p>x"</script><style>p{}</STYLE><p>kept',
            "kept",
        ),
        ("<p title='a > b'>1 < 2<!-- <p>no --></p><!-- never closed <p>no", "1 < 2"),
        ('<p>cut off <a href="x', "cut off"),
        (
            "<p>a<span class=ad>b<span>c</span>d</span>e<button>f</button></p><p hidden>g",
            "ae",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Head</h1></header><p>Body",
            "Head\nBody",
        ),
        (
            "<article><p>Body<aside>More</aside><form>Mail</form><div id=comments><p>Hi",
            "Body",
        ),
        (
            "<article><p><a href=x>Only a link</a><ul><li>one<li>two</ul>",
            "Only a link\none\ntwo",
        ),
        (
            "<form><div class='has-sidebar'><nav>Menu</nav><main><p>Body</main></div></form>",
            "Body",
        ),
        ("<div class=ad>Buy</div><article></article><footer>Imprint</footer>", ""),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        (
            "<table><tr><td><p>Side</td><td><h1>Head</h1><p>The body</table>",
            "Head\nThe body",
        ),
        (
            "<article><p>Body</p><article><p>A much longer reader's comment</article>",
            "Body",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>Body <a>link</a>",
            "Body link",
        ),
        pytest.param(f"a&#{'9' * 5000};b", "a\ufffdb", id="endless number"),
        pytest.param(
            "<div>" * 20_000 + "deep" + "<a " * 20_000, "deep", id="deep and unclosed"
        ),
    ],
)
def test_extracts_single_page_using_markup_only(source, text):
    assert extract_without_template(source) == text


def test_class_placement_requires_consistent_order_within_one_gap():
    classes = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20}
    nested = hash_class_placements([1, 4, 9, 5, 4, 5, 2, 3], classes)
    assert None not in nested.values()
    assert hash_class_placements([1, 4, 5, 2, 3], classes) == nested
    assert hash_class_placements([1, 2, 4, 5, 3], classes)[20] not in (None, nested[20])
    for tokens in ([1, 4, 2, 5, 3], [1, 4, 5, 5, 4, 2, 3], [1, 4, 5, 2, 4, 5, 3]):
        assert hash_class_placements(tokens, classes) == {10: nested[10], 20: None}


def test_skips_text_in_deeply_nested_controls_until_outermost_closes():
    # Synthetic malformed page.
    depth = 50_000
    controls = "<button>" * depth + "<b>no</b>" * depth + "no</button>" * depth
    assert [block.text for block in Outline(f"<p>one {controls} two</p>").blocks] == [
        "one two"
    ]
