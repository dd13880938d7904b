"""Tests for extracting the main text from HTML. All sites and pages defined here are synthetic."""

import random
import re
from html import escape, unescape

import pytest

from odoflow.llm.corpus import read_corpus
from odoflow.llm.dom import Page, match_trees
from odoflow.llm.html_extraction import extract_main_text, induce_wrappers, page_texts
from odoflow.llm.wrappers import MAX_WIDTH, Wrapper, induce_skeleton
from odoflow.session import session_settings
from tests.llm.support import STRESS_CONF, prose, table, with_colliding_columns
from tests.support import sort_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# The article is `title` with `body` or `boxes`. `short` and `long` vary by page; `legal` does not.
MARKED_LAYOUTS = {
    "semantic": """<body class="has-sidebar"><header><h1>Site</h1><nav>{menu}</nav></header>
        <div class="cookie-notice">{legal}</div><main><article><header><h1>{title}</h1></header>
        {body}<div class="adSlot">{short}</div><form><label>{short}</label></form>
        <footer>{short}</footer><section id="comments"><article><p>{long}</p></article></section>
        </article><aside><p>{long}</p></aside></main><footer>{legal}</footer>""",
    "classes": """<div id="top"><ul>{menu}</ul></div><div class="page sidebar-left">
        <div class="post"><h1>{title}</h1><div class="entry-content">{body}</div></div>
        <div class="sidebar"><p>{long}</p></div><div class="comment-list"><p>{long}</p></div></div>
        <p style="display: none">{long}</p><div id="site_footer">{legal}</div>""",
}
UNMARKED_LAYOUTS = {
    "soup": """<div><div>{menu}</div><div>{short}</div></div><div><p>{legal}</p></div>
        <div><div><h1>{title}</h1>{body}<p>Tell your friends about us.</p></div>
        <div><div><p>{short}</p></div><div><p>{short}</p></div></div></div>""",
    "table": """<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{short}
        <tr><td colspan=3>{legal}</table>""",
    "boxes": """<div class="a1">{short}</div><div class="b2"><div class="c3">{title}</div>{boxes}
        <div><h3>12 Comments</h3><p>{long}</p></div></div><div class="d4">{legal}</div>""",
}


def generate_site_pages(rng, site_name, layout, n_pages):
    """Yield (url, html, expected text) per page. A third of the articles share a paragraph."""
    legal = prose(rng, 400)
    shared_paragraph = prose(rng, 40)
    for n in range(n_pages):
        title = prose(rng, 6)
        paragraphs = [prose(rng, 30) + " <&>" for _ in range(rng.randrange(1, 6))]
        paragraphs += [shared_paragraph] * (n % 3 == 1)
        html = layout.format(
            title=title,
            body="".join(f"<p>{escape(paragraph)}</p>" for paragraph in paragraphs),
            boxes="".join(
                f'<div class="c3">{escape(paragraph)}</div>' for paragraph in paragraphs
            ),
            menu="".join(
                f'<li><a href="/{k}">{prose(rng, 2)}</a>' for k in range(n % 4 + 2)
            ),
            short=prose(rng, 9),
            long=prose(rng, 300),
            legal=legal,
        )
        text = " ".join(" ".join([title, *paragraphs]).split())
        yield f"https://{site_name}{n_pages}.example/{n}", html, text


@pytest.mark.parametrize("settings", [{}, STRESS_CONF])
def test_extracts_articles_without_boilerplate(spark, settings):
    rng = random.Random(13)
    site_specs = [(*layout, n) for layout in MARKED_LAYOUTS.items() for n in (1, 2, 60)]
    site_specs += [(*layout, n) for layout in UNMARKED_LAYOUTS.items() for n in (3, 20)]
    pages = [page for spec in site_specs for page in generate_site_pages(rng, *spec)]
    # The same article duplicated across many URLs.
    pages += [(f"https://mirror.example/{n}", *pages[0][1:]) for n in range(9)]
    # A page containing only its host's boilerplate.
    url, html, _ = next(page for page in pages if "table20" in page[0])
    pages.append((f"{url}/gone", "<table><tr><td>" + html[html.rindex("<tr>") :], ""))
    pages_df = table(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(pages)], PAGES_SCHEMA
    )
    with session_settings(spark, settings):
        actual = dict(extract_main_text(pages_df)["url", "text"].collect())
    assert [url for url, _, text in pages if actual[url] != text] == []


def find_mismatched_pages(spark, pages):
    """Extract all pages under one host and return the indexes of those with unexpected text."""
    rows = [(n, f"x://h/{url}", html) for n, (url, html, _) in enumerate(pages)]
    actual = dict(
        extract_main_text(table(spark, rows, PAGES_SCHEMA))["page_id", "text"].collect()
    )
    return [n for n, (_, _, text) in enumerate(pages) if actual[n] != text]


def test_removes_boilerplate_from_duplicate_pages(spark):
    pages = [
        *generate_site_pages(random.Random(20), "soup", UNMARKED_LAYOUTS["soup"], 12)
    ]
    assert find_mismatched_pages(spark, pages * 6) == []


def test_removes_boilerplate_with_single_seed_page(spark):
    pages = [
        *generate_site_pages(random.Random(21), "soup", UNMARKED_LAYOUTS["soup"], 12)
    ]
    pages_df = table(
        spark, [(n, *page[:2]) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    actual = extract_main_text(pages_df, induce_wrappers(pages_df, seed_pages=1))
    assert collect_sorted_rows(actual["url", "text"]) == sort_rows(
        (url, text) for url, _, text in pages
    )


@pytest.mark.parametrize("n_other", [12, 4])
@pytest.mark.parametrize(
    "other",
    [
        UNMARKED_LAYOUTS["table"],
        "<div><div><h1>{title}</h1>{body}</div></div><div><p>{legal}",
    ],
    ids=["other paths", "same paths"],
)
def test_learns_separate_template_per_host_layout(spark, other, n_other):
    rng = random.Random(22)
    pages = [*generate_site_pages(rng, "soup", UNMARKED_LAYOUTS["soup"], 40 - n_other)]
    assert (
        find_mismatched_pages(
            spark, [*pages, *generate_site_pages(rng, "other", other, n_other)]
        )
        == []
    )


def test_detects_template_despite_duplicate_error_pages(spark):
    pages = [
        *generate_site_pages(random.Random(23), "soup", UNMARKED_LAYOUTS["soup"], 20)
    ]
    error_pages = [
        (f"gone/{n}", "<center><p>No such page.", "No such page.") for n in range(10)
    ]
    assert find_mismatched_pages(spark, pages + error_pages) == []


def test_preserves_text_shared_by_few_articles(spark):
    rng = random.Random(24)
    pages = [*generate_site_pages(rng, "soup", UNMARKED_LAYOUTS["soup"], 20)]
    for n, (url, html, text) in enumerate(pages[:3]):
        html = html.replace("<p>Tell", "<table><tr><td>Final score</table><p>Tell")
        pages[n] = url, html, f"{text} Final score"
    # Near-duplicates of one article: the usual layout plus an extra element, and a separate layout.
    url, html, text = pages[-1]
    for n in range(3):
        pages.append((url, f"{html}<center>Visit {n}</center>", text))
        pages.append(
            (url, f"<section><p>{escape(text)}</section><center>Print {n}", text)
        )
    assert find_mismatched_pages(spark, pages) == []


def test_removes_boilerplate_without_skeleton_slot(spark):
    rng, pages = random.Random(25), []
    for n in range(4):
        (html_before, text_before), (html_after, text_after) = (
            generate_mixed_article(rng, 2 * MAX_WIDTH) for _ in range(2)
        )
        html = f"<article>{html_before}<div><p>Tell your friends.</p></div>{html_after}</article>"
        pages.append((n, html, f"{text_before} {text_after}"))
    assert find_mismatched_pages(spark, pages) == []


def generate_mixed_article(rng, n_blocks, container="{}"):
    """Return (html, text) for random paragraphs, headings and blockquotes, ten per container."""
    texts = [f"Block {rng.random()}" for _ in range(n_blocks)]
    blocks = [
        "<{0}>{1}</{0}>".format(rng.choice(["p", "h2", "blockquote"]), t) for t in texts
    ]
    sections = (
        container.format("".join(blocks[i : i + 10])) for i in range(0, n_blocks, 10)
    )
    return "".join(sections), " ".join(texts)


@pytest.mark.parametrize("box", ["{}", "<section>{}</section>"])
def test_width_limited_skeleton_does_not_truncate_long_articles(box):
    rng = random.Random(18)
    layout = '<div>Site</div><article>{}</article><div class="end">Imprint'
    articles = [generate_mixed_article(rng, 5000, box) for _ in range(3)]
    pages = [Page(layout.format(html)) for html, _ in articles]
    slots = induce_skeleton(pages)
    assert len(slots) < 2 * MAX_WIDTH
    assert slots[-1]["label"] == "div end" and slots[-1]["texts"]
    assert [Wrapper(slots).main_text(page) for page in pages] == [
        text for _, text in articles
    ]


def test_removes_boilerplate_paragraph_regardless_of_position(spark):
    rng = random.Random(19)
    layout = "<article>{}<p>Tell your friends about us.</p></article>"
    articles = [
        generate_mixed_article(rng, n_blocks) for n_blocks in [*range(5, 30), 1000]
    ]
    rows = [
        (n, f"x://h/{n}", layout.format(html)) for n, (html, _) in enumerate(articles)
    ]
    actual = collect_sorted_rows(
        extract_main_text(table(spark, rows, PAGES_SCHEMA))["page_id", "text"]
    )
    assert actual == sort_rows((n, text) for n, (_, text) in enumerate(articles))


def test_wrapper_extracts_unseen_page_where_heuristics_fail(spark):
    *training_pages, (url, html, text) = generate_site_pages(
        random.Random(14), "soup", UNMARKED_LAYOUTS["soup"], 8
    )
    wrappers = induce_wrappers(
        table(spark, [(0, *page[:2]) for page in training_pages], PAGES_SCHEMA)
    )
    assert Wrapper(None).main_text(Page(html)) != text
    assert (
        extract_main_text(table(spark, [(1, url, html)], PAGES_SCHEMA), wrappers)
        .first()
        .text
        == text
    )


def test_query_extracts_articles_from_sample_pages(spark, fleet):
    expected = []
    for page in read_corpus(spark, fleet, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, fleet)) == sort_rows(expected)


@pytest.mark.parametrize(
    "html, text",
    [
        ("just  text", "just text"),
        (
            "<p>a<b>b</b>c<br>d<p>e &amp;lt; &#233;&eacute; 1 < 2",
            "abc d e &lt; éé 1 < 2",
        ),
        (
            '<P title="a>b">x<!-- <p>y --><script>"</p>"</script><svg/>z</P></i></div>',
            "xz",
        ),
        (
            "<head><title>t</title><style>p{}</style></head><p>x<script>never closed",
            "x",
        ),
        (
            '<p>x<span class="ad">buy <span>it</span> now</span> y<span hidden>z</span>',
            "x y",
        ),
        (
            '<article><p><a href="/">all a link</a></p><ul><li>one<li>two</ul>',
            "all a link one two",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>x" + "<a b='" * 20_001, "x"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:12],
)
def test_handles_malformed_and_edge_case_html(html, text):
    assert Wrapper(None).main_text(Page(html)) == text


def test_match_trees_finds_maximum_ordered_matching():
    def max_matching(left_nodes, right_nodes):
        if not left_nodes or not right_nodes:
            return 0
        a, b = left_nodes[0], right_nodes[0]
        paired_size = a.label == b.label and 1 + max_matching(
            a.children, b.children
        ) + max_matching(left_nodes[1:], right_nodes[1:])
        return max(
            paired_size,
            max_matching(left_nodes[1:], right_nodes),
            max_matching(left_nodes, right_nodes[1:]),
        )

    rng = random.Random(15)
    tags = ["<div>", "<section>", "</div>", "</section>"]
    for _ in range(200):
        left, right = (Page("".join(rng.choices(tags, k=16))).root for _ in range(2))
        pairs = dict(match_trees(left, right))
        assert len(set(pairs.values())) == len(pairs) == max_matching([left], [right])
        assert all(
            a.label == b.label and pairs.get(a.parent) is b.parent
            for a, b in pairs.items()
        )


def test_handles_edge_case_rows(spark):
    long_html = "".join(f"<p>word {n}</p>" for n in range(50_000))
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (None, "x://h/", None),
        (2, "x://h/", ""),
    ]
    pages_df = with_colliding_columns(
        table(spark, [*rows, (3, "x://h/", long_html)], PAGES_SCHEMA)
    )
    expected_texts = ["a", "a", "", "", " ".join(f"word {n}" for n in range(50_000))]
    actual = collect_sorted_rows(extract_main_text(pages_df)["page_id", "text"])
    assert actual == sort_rows(zip([1, 1, None, 2, 3], expected_texts))
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
