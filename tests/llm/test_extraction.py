"""The sites here are made up for the tests."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from offblock.llm import extraction
from offblock.llm.extraction import (
    extract_main_text,
    infer_wrappers,
    extract_article_text,
)
from offblock.llm.jobs import page_articles
from offblock.llm.markup import PLAIN, StartTag
from offblock.llm.wrappers import Part, parse_page
from offblock.sources.tables import create_literal_df
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, read_rows, with_conflicting_columns

PAGE_WITH_BOILERPLATE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1><p>Slogan</p></header><nav><a href=/>Home</a></nav>
<div id="cookie-notice"><p>We use cookies, and this sentence is the longest of the page.</p></div>
<main><article class="post tag-social"><header><h1>Title</h1></header><p>One</p>
<div class="ad-slot">Buy</div><p>Two<span class="sponsored">Buy</span></p><aside>More</aside>
<form><label>Mail</label></form><p hidden>No</p><ul><li>Three<li>Four</ul>
<section id="comments"><article><p>A reader writes at far greater length.</p></article></section>
</article></main><div class="sidebar"><p>Side</p></div><footer>End</footer></body></html>"""


def pages(spark, rows: list[tuple]):
    df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df.repartition(3))


def unmarked_page(number: int) -> tuple[str, str]:
    """Return a page without semantic markup and its expected article text."""
    title = generate_text(number, 5)
    paragraphs = [
        generate_text(100 * number + i, 40 if number else 3)
        for i in range(1 + number % 4)
    ]
    links = "".join(
        f"<li><a href=#>{generate_text(number + i + 50, 3)}</a>" for i in range(3)
    )
    comments = "".join(
        f"<div class=e><h4>{generate_text(number + 70, 2)}</h4><p>{generate_text(number + i + 80, 25)}</div>"
        for i in range((number + 2) % 3)
    )
    page = (
        f"<div class=a><p>{generate_text(999, 300)}</div><div class=b><h1>{title}</h1></div>"
        f"<div class=c><p>{'<p>'.join(paragraphs)}<div class=d>Tell a friend</div><ul>{links}</ul>"
        f"</div><div class=f>{comments}</div>"
    )
    return page, " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("samples", "expression"),
    [
        (["<ul><li>a</ul>", "<ul><li>a<li>b</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<h1>a</h1>", "<h1>b</h1><p>c<p>d"], "<h1>#text</h1>(<p>#text</p>)*"),
        (
            ["<dt>a<dd>b", "<dt>a<dd>b<dd>c<dt>d<dd>e"],
            "(<dt>#text</dt>(<dd>#text</dd>)+)+",
        ),
    ],
)
def test_mismatches_become_optional_or_repeated(samples, expression):
    for ordered in (samples, samples[::-1]):
        wrapper = reduce(Part.absorb, (parse_page(sample)[0] for sample in ordered))
        assert Part.loads(wrapper.dumps()).expression() == expression


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (PAGE_WITH_BOILERPLATE, "Title One Two Three Four"),
        (f"<form>{PAGE_WITH_BOILERPLATE}</form>", "Title One Two Three Four"),
        (
            "<P>un<b>broken</b> &amp;lt;\n\t&#233;&#x41;<br>next&nbsp;</P>",
            "unbroken &lt; éA next",
        ),
        ("<p title='a > b'>1 < 2 <!-- <p>no --> <a href=x>link</a>", "1 < 2 link"),
        ("<article><h1>Same</h1><p><b>Same<br><p>Same</article>", "Same Same Same"),
        (
            "<div><section><p>one one</section><section id=b><p>two</section></div>",
            "one one two",
        ),
        ("<p>text<script>never closed <p>", "text"),
        ("no markup &#" + "9" * 5000 + ";", "no markup \N{REPLACEMENT CHARACTER}"),
        ("<div>" * 5000 + "deep<nav>menu</nav>", "deep"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(10),
)
def test_extracts_text_without_wrapper(page, text):
    assert extract_article_text(page) == text


TAG_SOUP = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <li> <h1> </h1> <td> <b> <dl> word word word".split()
    )
).map(" ".join)


def prune_wrapper(wrapper: Part, max_parts: int) -> Part:
    """Drop the parts with the lowest page counts until at most ``max_parts`` remain."""
    parts = sorted(wrapper.walk(), key=lambda part: -part.pages)
    pruned_ids = set(map(id, parts[max_parts:]))
    for part in parts[:max_parts]:
        part.children = [
            child for child in part.children if id(child) not in pruned_ids
        ]
    return wrapper


@given(st.lists(TAG_SOUP, min_size=1, max_size=4), st.integers(1, 30))
def test_preserves_all_article_words_with_any_wrapper(bodies, max_parts):
    samples = [f"<article>{body}</article>" for body in bodies]
    inferred = prune_wrapper(
        reduce(Part.absorb, (parse_page(sample)[0] for sample in samples)), max_parts
    )
    wrapper = Part.loads(inferred.dumps())
    for sample in samples:
        assert extract_article_text(sample, wrapper).count("word") == sample.count(
            "word"
        )
    assert wrapper.dumps() == inferred.dumps()


def test_wrapper_succeeds_where_single_page_extraction_fails(spark, monkeypatch):
    monkeypatch.setattr(extraction, "_LAYOUT_GROUPS", 3)
    site = [unmarked_page(number) for number in range(24)]
    assert extract_article_text(site[0][0]) != site[0][1]
    df = pages(
        spark, [(i, f"HTTP://Site.example:80/{i}", site[i][0]) for i in range(24)]
    )
    wrappers = infer_wrappers(df.filter("page_id >= 12"))
    assert_rows(wrappers.drop("wrapper"), [("site.example", 12)])
    assert_rows(
        infer_wrappers(df.filter("page_id >= 12").coalesce(1)), wrappers.collect()
    )
    expected = [(i, article) for i, (_, article) in enumerate(site)]
    assert_rows(extract_main_text(df, wrappers).select("page_id", "text"), expected)


@pytest.mark.parametrize(
    ("entries", "counts"),
    [(300, [12]), (120, [20, 16, 12])],
    ids=["long page", "three templates"],
)
def test_wrapper_preserves_all_parts_of_large_templates(spark, entries, counts):
    menu = "".join(f"<div class=m{i}><a href=#>Entry</a></div>" for i in range(entries))
    site = [
        (f"<div class=t{template}><nav>{menu}</nav>{page}</div>", article)
        for template, count in enumerate(counts)
        for page, article in map(unmarked_page, range(count))
    ]
    df = pages(
        spark, [(i, "http://site.example/", page) for i, (page, _) in enumerate(site)]
    )
    expected = [(i, article) for i, (_, article) in enumerate(site)]
    assert_rows(extract_main_text(df).select("page_id", "text"), expected)
    parts = Part.loads(infer_wrappers(df).first().wrapper).walk()
    page_counts = [part.pages for part in parts if part.label.name.startswith("m")]
    assert sorted(page_counts) == sorted(counts * entries)


@pytest.mark.parametrize("optional", [31, 32, 33, 400])
@pytest.mark.parametrize("ending", ["", "Last words"])
def test_removes_boilerplate_after_any_number_of_optional_parts(optional, ending):
    def make_page(number: int, tags: list[str], closing_text: str) -> str:
        body = "".join(
            f"<{tag}>{generate_text(number, 20)}</{tag}>" for tag in ["p", "p", *tags]
        )
        return f"<article>{body}<div class=d>Tell a friend</div><p>{closing_text}</article>"

    tags = ["p" if i % 2 else f"box{i}" for i in range(optional)]
    samples = (make_page(number, tags, generate_text(number, 3)) for number in range(8))
    wrapper = reduce(Part.absorb, (parse_page(sample)[0] for sample in samples))
    text = extract_article_text(make_page(9, [], ending), Part.loads(wrapper.dumps()))
    assert text == f"{generate_text(9, 20)} {generate_text(9, 20)} {ending}".strip()


@given(st.text("abcd", max_size=40), st.text("abcde", max_size=40))
def test_alignment_matches_longest_common_subsequence(left, right):
    lcs_row = [0] * (len(right) + 1)
    for tag in left:
        prev_row = lcs_row.copy()
        for j, right_tag in enumerate(right):
            lcs_row[j + 1] = (
                prev_row[j] + 1
                if tag == right_tag
                else max(prev_row[j + 1], lcs_row[j])
            )

    def make_element(tags: str) -> Part:
        return Part(
            StartTag("div", "", PLAIN), [Part(StartTag(tag, "", PLAIN)) for tag in tags]
        )

    merged = "".join(
        part.label.tag
        for part in make_element(left).absorb(make_element(right)).children
    )
    assert len(merged) == len(left) + len(right) - lcs_row[-1]
    for tags in (left, right):
        remaining = iter(merged)
        assert all(tag in remaining for tag in tags)


LAYOUTS = [
    "<table><tr><td>{menu}<tr><td>{links}<td>{title}{body}<td>{side}<tr><td>{end}</table>",
    "{notice}<div>{menu}</div><div>{title}{body}{comments}</div><div>{side}</div><div>{end}</div>",
    "<div class=c1>{menu}</div><div class=c2>{title}<div class=c3>{body}</div>{comments}</div>"
    "<div class=c4>{side}</div><p>{end}",
    "<div class=row>{links}</div><div class=row><div class=col>{side}</div><div class=col>{title}"
    "{body}<div>{menu}</div></div></div><div class=row>{comments}</div>{notice}",
]


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_held_out_pages_without_semantic_markup(spark, layout):
    rng, rows, expected = random.Random(7), [], []

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.getrandbits(32), rng.randint(min_words, max_words))

    for page_id in range(30):
        tags = [
            "p",
            *rng.choices(["p", "p", "p", "h2", "blockquote"], k=rng.randrange(8)),
        ]
        title, blocks = random_text(3, 8), [random_text(3, 80) for _ in tags]
        links = [f"<a href=#>{random_text(1, 3)}</a>" for _ in range(rng.randint(3, 7))]
        comments = [
            f"<div><h4>{random_text(1, 2)}</h4><p>{random_text(5, 90)}</div>"
            for _ in range(page_id % 4)
        ]
        page = layout.format(
            title=f"<h1>{title}</h1>",
            body="".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks)),
            menu=" | ".join(links),
            links=f"<ul><li>{'<li>'.join(links)}</ul>",
            side=f"<h3>{random_text(1, 3)}</h3><p>{random_text(10, 60)}</p>",
            comments=f"<div><h3>Replies</h3>{''.join(comments)}</div>",
            notice=f"<div><p>{generate_text(1, 40)}</div>" * (page_id % 2),
            end=random_text(5, 20),
        )
        rows.append((page_id, "https://site.example/", page))
        expected.append((page_id, " ".join([title, *blocks])))
    extracted = extract_main_text(
        pages(spark, rows[15:]), infer_wrappers(pages(spark, rows[:15]))
    )
    assert_rows(extracted.select("page_id", "text"), expected[15:])


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(i, 8) for i in range(20_000)]
    duplicate_url = "http://copies.example/"
    rows = [(1, None, None), (2, "", ""), (None, "not a url", "<p>谷😀")]
    rows += [(3, duplicate_url, PAGE_WITH_BOILERPLATE)] * 9
    rows.append((4, "http://long.example", "<article><p>" + "<p>".join(paragraphs)))
    texts = ["", "", "谷😀", *["Title One Two Three Four"] * 9, " ".join(paragraphs)]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert_rows(extract_main_text(pages(spark, rows)), expected)
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_job_extracts_articles_from_stored_pages(spark, medium_data):
    expected = []
    for page_id, url, page in read_rows(medium_data, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_articles(spark, medium_data), expected)
