"""Tests for main text extraction. All pages are synthetic."""

import html
import re
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martlet.llm import main_text
from martlet.llm.html_blocks import read_page
from martlet.llm.jobs import main_text_extraction
from martlet.llm.main_text import extract_main_text
from martlet.llm.suffix_array import count_owners_per_ngram, suffix_array
from tests.helpers import index_by_key, make_df, tuples
from tests.llm.corpus_helpers import read_source_rows, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
STREAMS = st.lists(st.integers(0, 1), max_size=12)
MENU = prose(901, 12)
NOTICE = prose(902, 30)
SHARE = prose(903, 10)


def paragraphs(seed):
    return [prose(10 * seed + n, 40) for n in range(3)]


def make_non_semantic_page(blocks):
    body = "".join(f"<p>{block}</p>" for block in blocks)
    return f"<div>Home</div><div>{MENU}</div><div>{body}</div><div>{NOTICE}</div>"


def extract_texts(spark, pages, **options):
    """Return the main text of each ``(host, html)`` page, in input order."""
    rows = [
        (n, host and f"https://{host}/{n}", page)
        for n, (host, page) in enumerate(pages)
    ]
    return [
        text
        for _, _, text in tuples(
            extract_main_text(make_df(spark, PAGES_SCHEMA, rows), **options)
        )
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(STREAMS, min_size=1, max_size=5), st.integers(1, 9))
def test_suffix_array_matches_brute_force_search(streams, ngram_size):
    terminated = [[*stream, -1 - i] for i, stream in enumerate(streams)]
    stream_ids = np.repeat(
        np.arange(len(terminated)), [len(stream) for stream in terminated]
    )
    tokens = np.unique(np.concatenate(terminated), return_inverse=True)[1]
    ngrams = [tuple(tokens[start : start + ngram_size]) for start in range(len(tokens))]

    order, _ = suffix_array(tokens, ngram_size)
    assert [ngrams[start] for start in order] == sorted(ngrams)
    expected = [
        len({i for i, other in zip(stream_ids, ngrams) if other == ngram})
        for ngram in ngrams
    ]
    assert count_owners_per_ngram(tokens, stream_ids, ngram_size).tolist() == expected


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a &amp;lt; <b>b</b>c&#233;\n\t d<br>e<p> </p>f", ["a &lt; bcé d e", "f"]),
        (
            '<title>t</title><script>s="</p><p>x"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ("<header><h1>site</h1></header><nav>n</nav>a<aside>s</aside><footer>f", ["a"]),
        (
            '<p class="cookie-notice">n<p>a<div id="userComments"><p>c</div>b',
            ["a", "b"],
        ),
        (
            "x<article><header><h1>t</h1>by me</header>a<form>f</form></article>y",
            ["t", "a"],
        ),
        ('<article>a</article><div class="comments"><article>c</article></div>', ["a"]),
        ('<form><div class="has-sidebar"><article>a</article></div>f</form>', ["a"]),
        ("<main><h1>t</h1><article>a <a>b</a></article>more</main>", ["t", "a b"]),
        ("<ul><li><a>Home</a><li><a>About us</a></ul><p>see <a>this</a>", ["see this"]),
        (
            '<p>a<span hidden>h</span><span style="display: none">h</span>b</i></div>',
            ["ab"],
        ),
        ("<![weird[x]]><table><tr><td>a<td>b</table>", ["a", "b"]),
        (
            'x<h1>t</h1><div class="postBody"><p>long enough</div>y',
            ["t", "long enough"],
        ),
        ('<div class="content">x</div><p>far more text', ["x", "far more text"]),
        (f"a&#{'9' * 5000};b", ["a\ufffdb"]),
        (
            '<div class="sidebar-layout"><article><h1>t</h1>a<p class="ad">x</article>y',
            ["t", "a"],
        ),
        ('<div class="comments"><article>only a comment</article></div>', []),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(17),
)
def test_parses_html_into_blocks_without_boilerplate(page, texts):
    assert [block.text for block in read_page(page).blocks] == texts


@pytest.mark.parametrize("shard_bytes", [1 << 22, 30_000])
def test_detects_boilerplate_per_host_without_semantic_markup(spark, shard_bytes):
    articles = [paragraphs(seed) for seed in range(62)]
    hosts = ["big.example"] * 58 + [
        "small.example",
        "SMALL.example:80",
        "lone.example",
        None,
    ]
    pages = [
        (host, make_non_semantic_page(blocks)) for host, blocks in zip(hosts, articles)
    ]
    expected = articles[:60] + [
        ["Home", MENU, *blocks, NOTICE] for blocks in articles[60:]
    ]
    assert extract_texts(spark, pages, shard_bytes=shard_bytes) == list(
        map("\n\n".join, expected)
    )


@pytest.mark.parametrize("shard_pages", [256, 7, 1])
def test_removes_rare_boilerplate_at_any_shard_size(spark, shard_pages):
    articles = [paragraphs(seed) for seed in range(40)]
    footers = [f"<div>{NOTICE}</div>"] * 2 + [""] * 38
    pages = [
        ("a.example", f"<div><p>{'<p>'.join(blocks)}</div>{footer}")
        for blocks, footer in zip(articles, footers)
    ]
    assert extract_texts(spark, pages, shard_pages=shard_pages) == list(
        map("\n\n".join, articles)
    )


def test_detects_template_across_single_page_shards_and_counts_duplicates_once(spark):
    articles = [*map(paragraphs, range(5)), *[paragraphs(0)] * 30]
    pages = [
        ("a.example", f"<article><p>{SHARE} {'<p>'.join(blocks)}")
        for blocks in articles
    ]
    assert extract_texts(spark, pages, shard_bytes=500) == list(
        map("\n\n".join, articles)
    )


def test_removes_template_inside_articles_but_keeps_quotations(spark):
    quotation = prose(77, 60)
    articles = [paragraphs(seed) + [quotation] * (seed < 4) for seed in range(12)]
    pages = [
        (
            "a.example",
            f"<article><p>{SHARE} {first}<p>{'<p>'.join(rest)}<div>{NOTICE}</div>",
        )
        for first, *rest in articles
    ]
    assert extract_texts(spark, pages) == list(map("\n\n".join, articles))


@pytest.mark.parametrize("shard_pages", [256, 3])
def test_removes_per_section_notices_but_keeps_shared_quotations(spark, shard_pages):
    shared_middle, shared_closing, quotation, disclaimer = (
        prose(seed, 20) for seed in range(910, 914)
    )
    sections = [("", f"<p>{NOTICE}")] * 22 + [(f"<p>{SHARE}", "")] * 13
    sections += [("", f"<div>{disclaimer}</div>")] * 5
    pages, expected = [], []
    for seed, (header, footer) in enumerate(sections):
        first, *rest = paragraphs(seed)
        body = [first, shared_middle, *rest] if seed % 2 else [first, *rest]
        body += [shared_middle] * (seed == 2) + [shared_closing] * (seed % 8 == 0)
        quotes = [quotation] * (seed % 4 == 1)
        text = "<p>".join(body) + "".join(
            f"<blockquote><p>{q}</blockquote>" for q in quotes
        )
        pages.append(
            ("a.example", f"<article><h1>Title{seed}</h1>{header}<p>{text}{footer}")
        )
        expected.append("\n\n".join([f"Title{seed}", *body, *quotes]))
    assert extract_texts(spark, pages, shard_pages=shard_pages) == expected


def test_keeps_shared_opening_paragraph_without_article_tag(spark):
    articles = [[SHARE] * (seed < 3) + paragraphs(seed) for seed in range(4)]
    pages = [("a.example", make_non_semantic_page(blocks)) for blocks in articles]
    assert extract_texts(spark, pages) == list(map("\n\n".join, articles))


def test_keeps_text_of_duplicate_and_near_duplicate_pages(spark):
    original = paragraphs(99)
    edited = [original[0], f"{original[1]} Updated.", original[2]]
    articles = [*map(paragraphs, range(8)), *[original] * 50, edited]
    pages = [("a.example", make_non_semantic_page(blocks)) for blocks in articles]
    assert extract_texts(spark, pages) == list(map("\n\n".join, articles))


def test_returns_one_result_per_edge_case_row(spark):
    long_text = prose(5, 200_000)
    rows = [(1, None, None), (2, "::", ""), (3, "http://a.example", "<nav>n</nav>")]
    rows += [
        (None, "http://a.example", f"<p>{long_text}"),
        *[(4, "http://a.example", "x")] * 2,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    )
    expected = [(None, long_text), (1, ""), (2, ""), (3, ""), (4, "x"), (4, "x")]
    assert tuples(result_df, "page_id", "text") == expected


def test_extracts_full_articles_from_sample_pages(spark, sample_dir):
    report = index_by_key(main_text_extraction(spark, sample_dir), "page_id")
    for page in read_source_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert report.pop(page["page_id"])[1:] == (page["url"], text, len(text))
    assert not report


def test_aggregates_only_candidate_duplicate_ngrams_per_host(spark):
    # Each synthetic page has 200 unique words followed by the same 12-word notice.
    notice = " ".join(f"notice{n}" for n in range(12))
    articles = [" ".join(f"p{page}w{n}" for n in range(200)) for page in range(12)]
    rows = [
        (n, f"https://a.example/{n}", f"<p>{article}</p><p>{notice}</p>")
        for n, article in enumerate(articles)
    ]
    pages = make_df(spark, "page_id long, url string, html string", rows)
    with mock.patch.object(
        main_text, "host_totals", wraps=main_text.host_totals
    ) as host_totals_spy:
        result_df = extract_main_text(pages, shard_pages=2)
    assert tuples(result_df, "page_id", "text") == list(enumerate(articles))
    candidate_rows = host_totals_spy.call_args_list[0].args[0].collect()
    assert sum(len(row.hashes) for row in candidate_rows) < 100
