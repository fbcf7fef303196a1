"""Tests for main text extraction. All pages in this file are synthetic."""

import html
import re
import sys
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estate_audit.llm import main_text
from estate_audit.llm.batches import RaggedArray
from estate_audit.llm.html_blocks import parse_blocks
from estate_audit.llm.main_text import BoilerplateConfig, extract_main_text
from estate_audit.llm.queries import page_texts
from estate_audit.llm.rising import pack_rising, unpack_rising
from estate_audit.llm.suffix_array import page_counts, suffix_array
from tests.llm.corpora import (
    LONG_TEXT_WORD_COUNT,
    generate_random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import make_dataframe, rows, measure_shuffle_write_bytes

TOKENS = st.lists(st.integers(0, 2), max_size=30)


def extract_texts(spark, pages, config=BoilerplateConfig()):
    page_rows = [
        (n, f"https://Site.example.com:80/{n}", page) for n, page in enumerate(pages)
    ]
    result = extract_main_text(
        make_dataframe(spark, "page_id bigint, url string, html string", page_rows),
        config,
    )
    return [text for _, text in rows(result, "page_id", "text")]


@settings(deadline=None)
@given(TOKENS, st.integers(1, 32))
def test_suffixes_are_sorted_to_requested_depth(tokens, depth):
    order, intervals = suffix_array(np.array(tokens, np.int64), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in range(len(tokens))]
    assert order.tolist() == sorted(range(len(tokens)), key=prefixes.__getitem__)
    assert intervals.tolist() == [
        sorted(set(prefixes)).index(prefixes[start]) for start in order
    ]


@settings(deadline=None)
@given(st.lists(TOKENS, min_size=1, max_size=5), st.integers(1, 6))
def test_page_counts_match_brute_force_ngram_counts(pages, length):
    ngrams_by_page = [
        [tuple(p[pos : pos + length]) for pos in range(len(p) - length + 1)]
        for p in pages
    ]
    pages_by_ngram = defaultdict(set)
    for page_id, ngrams in enumerate(ngrams_by_page):
        for ngram in ngrams:
            pages_by_ngram[ngram].add(page_id)
    expected = [
        [
            max(
                [
                    1,
                    *(
                        len(pages_by_ngram[gram])
                        for gram in ngrams[max(0, pos - length + 1) : pos + 1]
                    ),
                ]
            )
            for pos in range(len(page))
        ]
        for page, ngrams in zip(pages, ngrams_by_page)
    ]
    actual = page_counts(
        RaggedArray.of_rows([np.array(page, np.int64) for page in pages]), length
    )
    assert [counts.tolist() for counts in actual] == expected


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a <b>b</b>c&amp;d&nbsp;\n e<p>f &lt;i&gt; &#x41;",
            ["a bc&d e", "f <i> A"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ('<p title="x>y">1 < 2<br>3</p></b></div>4<a href="', ["1 < 2", "3", "4"]),
        ("<![if x]><?php y ?><P><B>a<br><p>b</B>c", ["a", "bc"]),
        ("<nav><ul><li>a<li>b</ul></nav>c<aside>d</aside><form>e</form>", ["c"]),
        (
            '<div class="top_ad">a</div><div id="cookieNotice">b</div><div class="read">c',
            ["c"],
        ),
        (
            '<p>a <span class="ad">b</span>c<p hidden>d<p style="display: none">e<p>f',
            ["a c", "f"],
        ),
        ('<form><div class="has-sidebar"><main>a</main></div></form>', ["a"]),
        (
            "<article><header><h1>a</h1>by b</header>c<article>d</article></article>",
            ["a", "c"],
        ),
        (f'<p class="overflow-hidden">a&#{"9" * 5_000};', ["a\ufffd"]),
        ("<p>a <svg><g>b</g></svg><my-tag>c</my-tag><button>d</button> e", ["a c e"]),
        ("<div>" * 50_000 + "a" + "</span>" * 50_000, ["a"]),
    ],
    ids=range(12),
)
def test_parse_blocks_handles_malformed_html_and_flags_boilerplate(page, expected):
    assert [
        block.text for block in parse_blocks(page) if not block.is_furniture
    ] == expected


@pytest.mark.parametrize("group_pages", [20, 1_000])
def test_extracts_article_without_semantic_markup(spark, group_pages):
    articles = [
        [
            generate_random_text(n, 30),
            "Short.",
            generate_random_text(-1 if n < 3 else n + 500, 20),
        ]
        for n in range(2, 102)
    ]
    pages = [
        f"<div>{generate_random_text(900 + n % 2, 12)}</div><div><p>{'<p>'.join(article)}</div>"
        f"<div>{generate_random_text(901, 20)} {n} {generate_random_text(902, 20)}</div><div>Imprint</div>"
        for n, article in enumerate(articles)
    ]
    actual = extract_texts(spark, pages, BoilerplateConfig(group_pages=group_pages))
    assert actual == ["\n".join(article) for article in articles]


def test_removes_blocks_shared_by_two_pages_when_host_is_split(spark):
    pages = [
        (
            n,
            "//host",
            f"<div>Home</div><div>{generate_random_text(99 + n // 2, 12)}</div><div>{generate_random_text(n, 30)}",
        )
        for n in range(60)
    ]
    pages_df = make_dataframe(spark, "page_id bigint, url string, html string", pages)
    result = extract_main_text(pages_df, BoilerplateConfig(group_pages=2))
    assert sorted((row.page_id, row.text) for row in result.collect()) == [
        (n, generate_random_text(n, 30)) for n in range(60)
    ]
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("ArrowEvalPython") == 1


def test_removes_site_template_but_keeps_duplicate_articles_and_shared_paragraphs(
    spark,
):
    articles = [
        [generate_random_text(n // 2, 30), generate_random_text(50 + n % 4, 20)]
        for n in range(24)
    ]
    pages = [
        f"<article><p>{'<p>'.join(article)}<p>{generate_random_text(99, 12)}</article>"
        f"<div>{generate_random_text(100 + n, 40)}</div>"
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == ["\n".join(article) for article in articles]
    near_duplicates = [
        f"<article>{generate_random_text(1, 30)}</article><div>{n}</div>"
        for n in range(20)
    ]
    assert extract_texts(spark, near_duplicates) == [generate_random_text(1, 30)] * 20


@pytest.mark.parametrize("group_pages, copies", [(256, 0), (3, 0), (256, 10_000)])
def test_detects_site_template_across_entire_host(spark, group_pages, copies):
    articles = [
        [generate_random_text(n, 30), generate_random_text(500 + n % 2, 20)]
        for n in range(100)
    ]
    articles += articles[:1] * copies
    pages = [
        f"<article><p>{'<p>'.join(paragraphs)}<p>{generate_random_text(999, 12)}</article>"
        for paragraphs in articles
    ]
    actual = extract_texts(spark, pages, BoilerplateConfig(group_pages=group_pages))
    assert actual == ["\n".join(article) for article in articles]


@pytest.mark.parametrize("group_pages", [2, 256])
def test_removes_near_duplicate_blocks_across_groups(spark, group_pages):
    pages = [
        f"<div>{generate_random_text(200 + n // 5, 20)} {n} {generate_random_text(300 + n // 5, 20)}</div><div>{generate_random_text(n, 30)}"
        for n in range(60)
    ]
    actual = extract_texts(spark, pages, BoilerplateConfig(group_pages=group_pages))
    assert actual == [generate_random_text(n, 30) for n in range(60)]


def test_results_are_independent_of_group_size(spark):
    rng = np.random.default_rng(0)

    def generate_page():
        block_specs = rng.integers([6, 25, 3], size=(rng.integers(5), 3)).tolist()
        blocks = "".join(
            f"<div>{generate_random_text(seed, 1 + size)} {n}</div>"
            for seed, size, n in block_specs
        )
        return "<article>" * int(rng.integers(2)) + blocks

    pages = [
        (n, f"//host{n % 3}", text)
        for n, text in enumerate([generate_page() for _ in range(90)] * 2)
    ]
    pages += [(200 + n, "//blank", "") for n in range(5)]
    pages_df = make_dataframe(spark, "page_id bigint, url string, html string", pages)
    expected = rows(extract_main_text(pages_df))
    for group_limits in (
        {"group_pages": 1},
        {"group_pages": 7},
        {"group_bytes": 2_000},
    ):
        assert (
            rows(extract_main_text(pages_df, BoilerplateConfig(**group_limits)))
            == expected
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**64 - 1)).map(sorted))
def test_sorted_integer_packing_round_trips(numbers):
    assert unpack_rising(pack_rising(np.array(numbers, np.uint64))).tolist() == numbers


def test_splitting_host_adds_little_shuffle_for_unshared_ngrams(spark):
    pages = [
        (
            n,
            "//host",
            f"<div>{generate_random_text(999, 12)}</div><p>{generate_random_text(n, 5_000)}",
        )
        for n in range(40)
    ]
    pages_df = make_dataframe(spark, "page_id bigint, url string, html string", pages)
    unsplit_df, split_df = (
        extract_main_text(pages_df, BoilerplateConfig(group_pages=n)) for n in (40, 10)
    )
    assert rows(split_df) == rows(unsplit_df)
    assert (
        measure_shuffle_write_bytes(split_df) - measure_shuffle_write_bytes(unsplit_df)
        < 2 * len(pages) * 5_000
    )


def test_distinguishes_ngrams_despite_hash_slot_collisions(spark, monkeypatch):
    monkeypatch.setattr(main_text, "_SLOTS_PER_BYTE", 0)
    pages = [
        f"<div>{generate_random_text(99 + n // 2, 12)}</div><div>{generate_random_text(n, 30)}"
        for n in range(20)
    ]
    assert extract_texts(spark, pages, BoilerplateConfig(group_pages=2)) == [
        generate_random_text(n, 30) for n in range(20)
    ]


def test_sorts_each_suffix_once_when_host_is_split(spark, monkeypatch):
    suffix_count = spark.sparkContext.accumulator(0)

    def suffix_array_spy(tokens, depth):
        suffix_count.add(int(np.count_nonzero(tokens >= 0)))
        return suffix_array(tokens, depth)

    monkeypatch.setattr("estate_audit.llm.suffix_array.suffix_array", suffix_array_spy)
    pages = [
        f"<div>{generate_random_text(99 + n // 2, 12)}</div><div>{generate_random_text(n, 30)}"
        for n in range(20)
    ]
    assert extract_texts(spark, pages, BoilerplateConfig(group_pages=4)) == [
        generate_random_text(n, 30) for n in range(20)
    ]
    tags_per_page, words_per_page = 2, 12 + 30
    assert suffix_count.value == len(pages) * (tags_per_page + words_per_page)


@pytest.mark.parametrize("group_pages", [1, 256])
def test_duplicate_detection_is_case_and_order_sensitive(spark, group_pages):
    words = generate_random_text(1, 12).split()
    variants = [" ".join(words), " ".join(words).upper(), " ".join(reversed(words))]
    articles = [
        [text, f'{generate_random_text(10 + n, 20)} <p> "é\0" 😀']
        for n, text in enumerate(variants)
    ]
    pages = [
        "".join(f"<div>{html.escape(text)}</div>" for text in paragraphs)
        for paragraphs in articles
    ]
    actual = extract_texts(spark, pages, BoilerplateConfig(group_pages=group_pages))
    assert actual == ["\n".join(article) for article in articles]


def test_collapses_unicode_whitespace_to_single_space():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        page = f"<p>{space}a{space}b{space}<p>{space}<p>c{space * 2}d"
        assert [block.text for block in parse_blocks(page)] == ["a b", "c d"]


def test_returns_one_row_per_edge_case_page(spark):
    long_text = generate_random_text(3, LONG_TEXT_WORD_COUNT)
    page_rows = [
        (1, None, None),
        (2, "", ""),
        (None, "x", "a"),
        (4, None, f"<p>{long_text}"),
        *[(5, "u", "b")] * 2,
    ]
    pages_df = with_clashing_columns(
        make_dataframe(spark, "page_id bigint, url string, html string", page_rows)
    )
    expected = [
        (None, "x", "a"),
        (1, None, ""),
        (2, "", ""),
        (4, None, long_text),
        *[(5, "u", "b")] * 2,
    ]
    assert rows(extract_main_text(pages_df), "page_id", "url", "text") == expected
    assert extract_main_text(pages_df.limit(0)).count() == 0
    assert extract_texts(spark, [None]) == [""]


def test_extracts_exact_article_text_from_every_corpus_page(spark, large_corpus):
    def extract_article_text(page):
        parts = re.sub(
            "<[^>]*>", "\0", re.search("<article>(.*)</article>", page, re.S)[1]
        ).split("\0")
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    actual = page_texts(spark, large_corpus).collect()
    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_parquet_rows(large_corpus, "pages", "page_id", "html")
    }
    assert {row.page_id: row.text for row in actual} == expected
    assert (
        sum(row.repeated_blocks for row in actual)
        > sum(row.marked_blocks for row in actual) / 2
    )
