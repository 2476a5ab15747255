"""Tests that extraction recovers the exact article text from HTML. All sites are synthetic."""

import html
import random
import re

import pytest

from shoptrail.llm import queries, wrappers
from shoptrail.llm.html_extraction import extract_main_text
from shoptrail.llm.html_tree import parse_page
from shoptrail.llm.wrappers import Shape, Slot, extract_articles, match_trees
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"

# In each layout, {menu}, {advert} and {comments} vary by page, while {notice} is constant.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><p>{notice}</p></header><nav>{menu}</nav><main><article>"
    "<header><h1>{title}</h1></header>{body}<aside>{advert}</aside><footer>{notice}</footer>"
    "</article><section id=comments>{comments}</section></main><form><p>{advert}</form>",
    "named": "<div class='page has-sidebar'><div id=topNav>{menu}</div><div class=post>"
    "<h1>{title}</h1><div class=ad-slot>{advert}</div>{body}</div><div class=sidebar>{advert}</div>"
    "<div class=comment-list>{comments}</div></div><div class=cookie-notice>{notice}</div>",
    "obscure": "<div class=q>{menu}</div>{sometimes}<div class=w><div class=e><h1>{title}</h1>"
    "<div class=r>{body}<div class=t>{notice}</div></div></div><div class=y>{advert}</div>"
    "<div class=u>{comments}</div></div><div class=i><p>{notice}<p>{notice}</div>",
    "bare": "<div><p>{notice}</p></div><div>{menu}</div><div><p>{advert}</p></div>"
    "<div><h1>{title}</h1>{body}<p>{notice}</p></div><div>{comments}</div>",
    "numbered": "<div class=c1><p>{advert}</div><h1>{title}</h1><div class='c2 7ad3f'>{body}</div>"
    "<div class=c3><p>{advert}</div><div class=c4><p>{notice}</div>",
    "flat": "<div class=m>{menu}</div><div class=n><h1>{title}</h1>{body}<div class=k>{comments}"
    "</div></div>",
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}"
    "<tr><td>{notice}</table></form>",
}
BODIES = {
    "paragraphs": "<p>{}</p>",
    "unclosed": "<p><b>{}<br>",
    "divisions": "<div>{}</div>",
    "sections": "<section class=part><p>{}</p></section>",
}


def build_site_pages(layout, body="paragraphs", pages=12):
    """Yield (page HTML, expected article text) pairs for one layout."""
    for seed in range(pages):
        rng = random.Random(seed)
        title, *lines = [
            generate_text((seed, n).__repr__(), 45 if n else 5)
            for n in range(3 + seed % 5)
        ]
        comment_template = "<div class=o><div class=a>{}</div><p>{}</p></div>"
        page = LAYOUTS[layout].format(
            title=title,
            body="".join(map(BODIES[body].format, lines)),
            menu="".join(
                f"<li><a href='/{word}'>{word}</a>"
                for word in generate_text(seed, 9).split()
            ),
            advert=generate_text(rng.random(), 12),
            notice=generate_text("notice", 50),
            sometimes=f"<div class=p>{generate_text(rng.random(), 9)}</div>"
            * (seed % 2),
            comments="".join(
                comment_template.format(n, generate_text(rng.random(), 25))
                for n in range(seed)
            ),
        )
        yield f"<html><head><title>{title}</title><body>{page}", "\n".join(
            [title, *lines]
        )


def run_extraction(pages):
    return extract_articles([parse_page(page) for page in pages])


@pytest.mark.parametrize("body", BODIES)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_article(layout, body):
    pages, articles = zip(*build_site_pages(layout, body))
    assert run_extraction(pages) == list(articles)


def test_handles_multiple_layouts_per_host():
    pages, articles = zip(
        *[*build_site_pages("named", pages=20)][10:],
        *build_site_pages("obscure", pages=10),
    )
    assert run_extraction(pages) == list(articles)


def test_merges_differently_structured_sections_into_one_article():
    sections = [
        f"<p>{generate_text(1)}",
        f"<h2>sub</h2><p>{generate_text(2, 200)}",
        "<ul><li>one<li>two</ul>",
    ]
    page = "<div><h1>top</h1>" + "".join(
        f"<section>{section}</section>" for section in sections
    )
    assert run_extraction([page]) == [
        f"top\n{generate_text(1)}\nsub\n{generate_text(2, 200)}\none\ntwo"
    ]


def test_detecting_unmarked_boilerplate_requires_distinct_pages():
    (page, article), (other_page, _) = build_site_pages("obscure", pages=2)
    assert (
        run_extraction([page] * 3) == [f"{article}\n{generate_text('notice', 50)}"] * 3
    )
    assert run_extraction([page, other_page])[0] == article


def test_article_versions_are_not_treated_as_boilerplate():
    page, article = list(build_site_pages("semantic"))[-1]
    versions = [
        page.replace("</article>", f"<p>version {n}</article>") for n in range(8)
    ]
    assert run_extraction(versions) == [f"{article}\nversion {n}" for n in range(8)]


def test_keeps_line_shared_by_many_articles():
    articles = [[generate_text(n), "shared line"][: 1 + n % 2] for n in range(20)]
    pages = ["<article><p>" + "<p>".join(lines) for lines in articles]
    assert run_extraction(pages) == list(map("\n".join, articles))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#233;&#x1F375; c&nbsp;d</p>",
            "a &amp; <b> é🍵 c d",
        ),
        ("<P> one\n\t<i>t</i>wo </P><p> </p><p>3 < 4", "one two\n3 < 4"),
        (
            '<script>"</p><p>no"</script><p title="a>b">yes<!-- <p>no --><style>no',
            "yes",
        ),
        (
            "<p>a<button>no</button> b<span hidden>no</span><svg/> c</p></div></b>",
            "a b c",
        ),
        (
            "<article><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e",
            "a\nb\nc\nd\ne",
        ),
        ("<article>a<p>b</p>c<br>d</article>", "a\nb\nc\nd"),
        ("<nav>menu</nav><article></article><footer>small print</footer>", ""),
        ("plain text", "plain text"),
        ('<p>kept<a href="never closed', "kept"),
        ("<p>a<script src=js/>no</script> b<iframe src='x'/>no</iframe>", "a b"),
        ("<p>a<script src='x'/> b<script>no</script> c<style/> d", "a b c d"),
        ("<p>a<script>write('<script>')</script> b", "a b"),
        ("<p>a<template><template>no</template>no</template> b", "a b"),
        (
            "<p>a<i style='DISPLAY: None'>no</i><i style='top:0;visibility:hidden'>no</i>",
            "a",
        ),
        ("<p style='backface-visibility: hidden'>shown", "shown"),
        ("<article><p>a</p><video><p>no player</video><p>b</article>", "a\nb"),
        pytest.param(
            f"&#{'1' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000}", "� A �", id="digits"
        ),
        pytest.param("<article>" + "<div>x" * 3000, "\n".join("x" * 3000), id="deep"),
        pytest.param(
            "<main>" + "<div>x</div><p>y" * 9000, "\n".join("xy" * 9000), id="wide"
        ),
    ],
)
def test_parsing_matches_browser_behavior(page, text):
    assert run_extraction([page]) == [text]


def test_tree_matching_preserves_order_and_prefers_larger_subtrees():
    def make_node(node_cls, tag, *children):
        return node_cls(tag, "", children)

    def make_subtree(node_cls, spec):
        return make_node(
            node_cls, spec[0], *(make_node(node_cls, tag) for tag in spec[1:])
        )

    template = make_node(
        Slot, "r", *(make_subtree(Slot, spec) for spec in ["a", "bxy", "c", "bxyz"])
    )
    page = make_node(
        Shape, "r", *(make_subtree(Shape, spec) for spec in ["c", "a", "bxz", "d"])
    )
    score, pairs = match_trees(template, page)
    assert score == 3 * 5 and pairs[2] == 3 and len(pairs) == 2


def test_aligns_many_distinct_siblings_in_linear_time(monkeypatch):
    def match_trees_spy(slot, shape):
        nonlocal num_comparisons
        num_comparisons += 1
        return match_trees(slot, shape)

    num_comparisons, sizes = 0, (1500, 900, 1200)
    monkeypatch.setattr(wrappers, "match_trees", match_trees_spy)
    articles = [[f"line {n} of {size}" for n in range(size)] for size in sizes]
    pages = [
        "".join(f"<p class='{line}'>{line}" for line in lines)
        + "<div class=z>small print</div>"
        for lines in articles
    ]
    assert run_extraction([f"<article>{page}" for page in pages]) == list(
        map("\n".join, articles)
    )
    assert num_comparisons < 200 * sum(sizes)


def test_removes_boilerplate_at_any_position_among_many_siblings():
    articles = [
        [f"line {n} of {position}" for n in range(150)] for position in (60, 70)
    ]
    pages = [[f"<p class='{line}'>{line}" for line in lines] for lines in articles]
    for page, position in zip(pages, (60, 70)):
        page.insert(
            position,
            "<div class=z>" + "".join(f"<p class=k{n}>note {n}" for n in range(5)),
        )
        page.insert(position + 1, "</div>")
    extracted = run_extraction(["<article>" + "".join(page) for page in pages])
    assert extracted == list(map("\n".join, articles))


@pytest.mark.parametrize("seed", range(5))
def test_matching_is_optimal_for_long_sibling_lists(seed):
    def generate_nodes(count, depth):
        for _ in range(count):
            label = rng.choice(["", "a", "b", str(rng.random())])
            children = (
                tuple(generate_nodes(rng.randrange(3), depth - 1)) if depth else ()
            )
            yield Shape(rng.choice(["p", "div", "ul"]), label, children)

    rng = random.Random(seed)
    left, right = (
        Shape("body", "", tuple(generate_nodes(rng.randrange(100, 180), 2)))
        for _ in range(2)
    )
    score, pairs = wrappers._match_siblings(left.children, right.children)
    assert match_trees(left, right) == (3 + score, pairs)


def test_handles_edge_case_rows_and_host_split_across_groups(spark):
    rows, expected = [], []

    def add_case(page_id, url, page, text):
        rows.append((page_id, url, page))
        expected.append((page_id, url, text, len(text)))

    for n, (page, article) in enumerate(build_site_pages("obscure", pages=90)):
        add_case(n, f"HTTP{'s' * (n % 2)}://user@Big.example:80/{n}?q=1", page, article)
    for n, (page, article) in enumerate(build_site_pages("table", pages=3), 100):
        add_case(n, "//small.example", page, article)
        add_case(n, "//small.example", page, article)
    add_case(200, "http://big.example/", None, "")
    add_case(None, None, "", "")
    add_case(None, "no host", "<p>🍵 \x00", "🍵 \x00")
    add_case(201, None, f"<p>{generate_text(1, 200_000)}", generate_text(1, 200_000))
    pages_df = add_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "text", "host", "group", "parts", "n_chars"
    )
    assert_rows(extract_main_text(pages_df, group_bytes=600_000), expected)


def test_oversized_or_duplicate_pages_do_not_affect_other_pages(spark):
    extra_pages_by_host = {
        "plain": [],
        "huge": [f"<p>{generate_text(1, 200_000)}"],
        "flooded": ["", "<h1>Not found</h1>"] * 300,
    }
    pages, articles = zip(*build_site_pages("obscure", pages=10))
    rows = [
        (n, f"//{host}.example", page)
        for host, extra_pages in extra_pages_by_host.items()
        for n, page in enumerate([*pages, *extra_pages])
    ]
    result_df = extract_main_text(table(spark, rows, PAGE_SCHEMA), group_bytes=250_000)
    expected = [(n, url, articles[n]) for n, url, _ in rows if n < 10]
    assert_rows(result_df.filter("page_id < 10").drop("n_chars"), expected)


def test_uses_one_wrapper_per_host_regardless_of_group_size(spark):
    sites = {
        f"{layout}.{body}": [*build_site_pages(layout, body)]
        for layout in LAYOUTS
        for body in BODIES
    }
    page, article = sites["semantic.paragraphs"][-1]
    sites["versions"] = [
        (
            page.replace("</article>", f"<p>version {n}</article>"),
            f"{article}\nversion {n}",
        )
        for n in range(8)
    ]
    sites["mixed"] = [*build_site_pages("named", pages=20)][10:] + [
        *build_site_pages("obscure", pages=10)
    ]
    rows = [
        (n, f"//{host}.example", *pair)
        for host in sites
        for n, pair in enumerate(sites[host])
    ]
    result_df = extract_main_text(
        table(spark, [row[:3] for row in rows], PAGE_SCHEMA), group_bytes=1
    )
    assert_rows(result_df.drop("n_chars"), [(n, url, text) for n, url, _, text in rows])


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


def test_page_articles_job_extracts_sample_articles(spark, sample_shop):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_shop, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_articles(spark, sample_shop), expected)
