"""Tests for main-text extraction, using synthetic sites and pages."""

import pytest

from saldo.llm.page_tree import parse_page
from saldo.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import as_multiset, frame, rows

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


def pages(spark, records):
    return with_conflicting_columns(frame(spark, PAGE_SCHEMA, records))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b<br>c<p> d&amp;\n e&#33; &lt;p&gt;</p>f", ["ab c", "d& e! <p>", "f"]),
        ('<script>s="</p><p>x"</script>a<!-- <p>x -->b<STYLE>p{}</STYLE >', ["ab"]),
        (
            "<!DOCTYPE html><title>x</title><div title='>' a=b>1 < 2</span></p></div>",
            ["1 < 2"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";<p", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [block.text for block in parse_page(html)[1]] == blocks


def make_unlabelled_page(page_number, paragraphs):
    """Build a page with no semantic markup, so boilerplate is detectable only by repetition."""
    return (
        "<div><div><p>Home</p><p>Archive</p></div>"
        f"<div>{'Buy soap now' if page_number % 2 else 'Fly to the moon'}</div>"
        f"<div><p>{'</p><p>'.join(paragraphs)}</p><div class=x1>Tell a friend</div></div></div>"
        f"<div>Visitor {page_number}. Imprint{'<p>Rare extra</p>' if page_number == 3 else ''}</div>"
    )


def test_entropy_alone_removes_boilerplate_per_host(spark, either_join):
    articles = [
        [generate_text(9 * n + k, 12) for k in range(1 + n % 4)] for n in range(30)
    ]
    articles[7] = articles[8] = articles[9]
    urls = ["http://Big.test/", "https://user@big.test:8080/x?y"]
    records = [
        (n, urls[n % 2], make_unlabelled_page(n, paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    records += [
        (n, "//b.test", f"<div><div><p>{generate_text(n)}</p></div></div>")
        for n in (40, 41, 42)
    ]

    actual = rows(
        extract_main_text(pages(spark, records), trust_markup=False), "page_id", "text"
    )

    expected = [
        *enumerate(map(" ".join, articles)),
        *[(n, generate_text(n)) for n in (40, 41, 42)],
    ]
    assert actual == expected


def test_node_importance_is_one_minus_text_entropy(spark):
    html = "<div>same</div><div>{}</div><div>{}</div>"
    records = [
        (n, "a.test", html.format("abcd"[n % 4], generate_text(n, 3)))
        for n in range(16)
    ]

    tree_df = build_site_style_tree(pages(spark, records), threshold=0.3).filter(
        "node != 0"
    )

    importance, pruned = zip(*rows(tree_df, "importance", "cut"), strict=True)
    assert importance == pytest.approx([0, 0.9 * 0.5, 0.9])
    assert pruned == (True, False, False)


def test_extracts_main_text_from_rare_layouts_on_large_host(spark, either_join):
    default_layout = "<div><p>{}</p></div><div><p>Imprint</p></div>"
    notice_layout = (
        "<div><p>{}</p><div>Prices may change</div></div><div><p>Imprint</p></div>"
    )
    nested_layout = "<div></div><div><p>Imprint</p><section>{}</section></div>"
    layouts = [notice_layout] * 4 + [nested_layout] * 4 + [default_layout] * 600
    records = [
        (n, "a.test", html.format(generate_text(n, 12)))
        for n, html in enumerate(layouts)
    ]

    actual = rows(
        extract_main_text(pages(spark, records), trust_markup=False), "page_id", "text"
    )

    assert actual == [(n, generate_text(n, 12)) for n in range(len(layouts))]


def test_importance_propagates_to_root_of_deep_tree(spark):
    html = "<div>" * 20 + "<section>Imprint</section>" + "<div>" * 20
    records = [(n, "a.test", html + generate_text(n, 12)) for n in range(4)]

    tree_df = build_site_style_tree(pages(spark, records))
    result_df = extract_main_text(pages(spark, records), tree_df, trust_markup=False)

    assert tree_df.filter("node = 0").first().importance == pytest.approx(0.9**41 / 2)
    assert rows(result_df, "page_id", "text") == [
        (n, generate_text(n, 12)) for n in range(4)
    ]


def test_single_page_host_uses_markup_to_remove_boilerplate(spark):
    html = """<body class="sidebar"><form><header><h1>Site</h1></header>
        <div class="cookie-notice">We bake</div><ul><li><a href=/a>Unmarked menu</a></ul>
        <div class="page has-sidebar"><article><header><h1>Title</h1></header>
        <p><a href=/b>All link</a></p><div class=ad_slot>Buy</div><h2 id=comments>On comments</h2>
        <p hidden>Secret</p><form>Mail us</form><section id=comments><article>First!</article>
        </section></article><aside>More</aside><div>Unmarked teaser</div></div>
        <div role=contentinfo>Legal</div></form>"""
    plain_html = "<ul><li><a href=/a>Unmarked menu</a></ul><div>Just <a href=/b>one</a> link</div>"

    result_df = extract_main_text(
        pages(spark, [(1, "a.test", html), (2, "b.test", plain_html)])
    )

    assert rows(result_df, "text") == [
        ("Just one link",),
        ("Title All link On comments",),
    ]


def test_keeps_wrappers_and_removes_hidden_spans_and_custom_boilerplate(spark):
    story = "<div class=menu>Home</div><div><h1>Title</h1><p>The story.</p></div>"
    expected = {
        f"<form>{story}</form>": "Title The story.",
        f'<div class="layout sidebar-left">{story}</div>': "Title The story.",
        f"{story}<div class=comments><p>{generate_text(0)}</p></div>": "Title The story.",
        "<div class=header><h1>Site</h1><p>Motto</p></div><p>The story.</p>": "The story.",
        "<form><p>Please sign in</p></form>": "",
        "<p>a <span class=ad>Buy <span>it</span> now</span>b<span hidden>x</span>c</p>": "a bc",
        '<p>a<ins style="display: none">never closed<p>b': "a b",
        "<pre>x <span class=comment># stays</span></pre>": "x # stays",
        "<app-root><p>a</p><cookie-banner><p>We bake</p></cookie-banner>b</app-root>": "a b",
        "<p>Posted <relative-time>today</relative-time>.</p>": "Posted today.",
    }

    result_df = extract_main_text(
        pages(spark, [(n, None, html) for n, html in enumerate(expected)])
    )

    assert rows(result_df, "page_id", "text") == list(enumerate(expected.values()))


def test_preserves_text_of_edge_case_and_duplicate_pages(spark):
    long_text = generate_text(0, 200_000)
    records = [
        (None, None, "no host"),
        (1, "a.test", None),
        (2, "", ""),
        (3, "::", "<p></p>"),
    ]
    records += [
        (4, "a.test", "<div>" * 5000 + long_text),
        *[(5, "b.test", "<p>copy</p>")] * 9,
    ]
    records += [
        (6, "c.test", f"<div>{generate_text(n, 1)}</div><article>same</article>")
        for n in range(9)
    ]

    actual = (
        extract_main_text(pages(spark, records)).select("page_id", "text").collect()
    )

    expected = [
        (None, "no host"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
        *[(5, "copy")] * 9,
    ]
    assert as_multiset(actual) == as_multiset(
        expected + [(6, f"{generate_text(n, 1)} same") for n in range(9)]
    )
    assert extract_main_text(pages(spark, [])).collect() == []
