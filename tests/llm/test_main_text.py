"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re
import time
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.main_text import extract_main_text
from tagloom.llm.page_blocks import Zone, split_blocks
from tagloom.llm.suffix_array import find_shared_ngrams, suffix_array
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_executed_plan,
    random_text,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load, sorted_rows

MARKUP_CASES = {
    "blocks and inline tags": (
        "<h1>A <b>b</b>c</h1>d<p>e\n\tf<br>g<ul><li>h",
        "A bc|d|e f|g|h",
    ),
    "references": (
        "<p>a&amp;b &lt;p&gt; &#233;&nbsp; &am &amp;lt;",
        "a&b <p> é &am &lt;",
    ),
    "a huge reference": (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
    "code and remarks": (
        "<title>t</title><script>'</p>'</script>a<!-- b -->c<style>d",
        "ac",
    ),
    "parts of the frame": (
        "<header>a</header><nav>b</nav>c<aside>d</aside><footer>e",
        "c",
    ),
    "class names": (
        "<div class='top-ad'>a</div><div id=cookieNotice>b</div><p class=bad>c",
        "c",
    ),
    "a describing class": (
        "<div class='has-sidebar'><p>a</p><div class=sidebar>b",
        "a",
    ),
    "a describing wrapper": ("<div class='page-with-menu'>a", "a"),
    "words of a heading's id": (
        "<h2 id=related-work>a</h2>b<div class=post-date>c",
        "a|b|c",
    ),
    "comments": (
        "<article><p>a<div id=comments><article>b</article></div></article>",
        "a",
    ),
    "outside the article": (
        "<h1>t</h1><p>a<article><header>b</header>c<footer>d",
        "t|b|c",
    ),
    "forms": ("<main>a<form>b<input><label>c</label></form></main>", "a"),
    "a form around everything": ("<form>a<div id=content>b</div></form>", "b"),
    "hidden and inline parts": (
        "<p hidden>a<p><button>b</button>c <button>d</button>e",
        "c e",
    ),
    "link lists": ("<ul><li><a href=/>a</a></ul><p>see <a href=/>b</a>", "see b"),
    "a cue on the article": ("<article class='post comments-open'><p>a<p>b", "a|b"),
    "a cue on its wrapper": (
        "<div class=content-sidebar-wrap><article>a</article>b",
        "a",
    ),
    "a cue on the body": ("<body class='sidebar-left comments'><p>a", "a"),
    "a teaser": ("<main><h1>t</h1><p>long text<section><article>b", "t|long text|b"),
    "teasers under a cue": (
        "<article>a</article><div class=related-posts><article>b",
        "a",
    ),
    "a teaser as the only article": (
        "<div class=sidebar><article>a</article></div>text",
        "text",
    ),
    "comments as the only articles": (
        "<p>a<div id=comments><article>b</article></div>",
        "a",
    ),
    "a cue inside a sentence": (
        "<p>at <span class=share-price>42</span> today",
        "at 42 today",
    ),
    "a cue that is a whole line": ("<p>a <i class=ad>b</i><p><i class=ad>c</i>", "a b"),
    "a cue as a topic": ("<article><section id=social-history>a</section><p>b", "a|b"),
    "a plain cue in an article": (
        "<article><div class='wide share-buttons'>a</div><p>b",
        "b",
    ),
    "unseen content": (
        "<p>a<svg><title/><text>b</text></svg><template>c</template>d",
        "ad",
    ),
}


def make_pages_df(spark, rows):
    return make_df(spark, "page_id long, url string, html string", rows)


def make_non_semantic_page(article: str, page_id: int) -> str:
    """Build a page without semantic markup, so boilerplate is detectable only by repetition."""
    ad = "<div>Shoes at half price for one week only</div>" * (page_id % 2)
    return (
        f"<div>Home</div><div>All our news and weather</div>{ad}<div>{article}</div><div>Print"
        f"</div><div>All rights are reserved by the owners of this site since {page_id}</div>"
    )


@given(st.lists(st.sampled_from([0, 1, 2**40]), max_size=40))
def test_suffix_array_sorts_suffixes(tokens):
    order = suffix_array(np.array(tokens, np.int64), len(tokens))
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@given(st.lists(st.lists(st.sampled_from([0, 2**25]), max_size=9)), st.integers(1, 5))
def test_shared_ngrams_match_brute_force(pages, length):
    ngrams = [
        {tuple(p[i : i + length]) for i in range(len(p) - length + 1)} for p in pages
    ]
    tokens = np.array([token for page in pages for token in page], np.int64)
    page_ids = np.array(
        [page_id for page_id, page in enumerate(pages) for _ in page], np.int64
    )
    for min_pages in (1, 3):
        starts = find_shared_ngrams(tokens, page_ids, length, min_pages)
        expected = (
            g
            for g in set().union(*ngrams)
            if sum(g in page for page in ngrams) >= min_pages
        )
        assert sorted(tuple(tokens[i : i + length]) for i in starts) == sorted(expected)


@pytest.mark.parametrize("case", MARKUP_CASES)
def test_detects_boilerplate_from_markup(case):
    page, expected = MARKUP_CASES[case]
    assert (
        "|".join(b.text for b in split_blocks(page) if b.zone > Zone.ASIDE) == expected
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>x", "<!--a-->x", "<svg>", "&a", "<a href=x>y"]
)
def test_parses_pathological_pages_in_linear_time(piece):
    start_time = time.process_time()
    split_blocks(piece * 50_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("shard_bytes", [10**6, 1])
def test_detects_repeated_boilerplate_regardless_of_sharding(spark, shard_bytes):
    # A third of the host's pages duplicate one article, and every tenth includes the same quote.
    quote = "</div><div>A stitch in time saves nine as they say"
    articles = [
        random_text(n if n % 3 else 0, 20) + quote * (n % 10 == 1) for n in range(400)
    ]
    rows = [
        (n, f"HTTP://A.example:80/{n}", make_non_semantic_page(a, n))
        for n, a in enumerate(articles)
    ]
    rows.append((400, "https://b.example/", "<div>All our news and weather</div>"))
    texts = extract_main_text(make_pages_df(spark, rows), shard_bytes=shard_bytes)
    expected = [
        *(a.replace("</div><div>", "\n") for a in articles),
        "All our news and weather",
    ]
    assert sorted_rows(texts, "page_id", "text") == list(enumerate(expected))


def test_article_blocks_are_removed_only_if_on_nearly_all_pages(spark):
    share_prompt = "<p>Please share this story with all your friends"
    quote = "A line that many pages quote"
    articles = [[random_text(n, 9), quote][: 1 + (n < 7)] for n in range(10)]
    rows = [
        (n, "//a", f"<article><p>{'<p>'.join(blocks)}{share_prompt}")
        for n, blocks in enumerate(articles)
    ]
    texts = extract_main_text(make_pages_df(spark, rows))
    assert sorted_rows(texts, "page_id", "text") == list(
        enumerate(map("\n".join, articles))
    )


def test_near_duplicate_pages_keep_article_text(spark):
    page = f"<article><p>{random_text(0, 9)}<p>{random_text(1, 9)}<p>Updated"
    rows = [(n, "//a", f"{page} {n}") for n in range(5)]
    expected = [
        (n, f"{random_text(0, 9)}\n{random_text(1, 9)}\nUpdated {n}") for n in range(5)
    ]
    assert (
        sorted_rows(extract_main_text(make_pages_df(spark, rows)), "page_id", "text")
        == expected
    )


def test_blocks_with_ambiguous_class_are_removed_only_if_repeated(spark):
    blocks = ["Follow us for more stories like this"] * 5 + [
        random_text(f"p{n}", 9) for n in range(5)
    ]
    page = "<article><p>{}<div class=social-life>{}</div></article>"
    rows = [
        (n, "//a", page.format(random_text(n, 30), block))
        for n, block in enumerate(blocks)
    ]
    expected = [
        (n, random_text(n, 30) + f"\n{block}" * (n >= 5))
        for n, block in enumerate(blocks)
    ]
    assert (
        sorted_rows(extract_main_text(make_pages_df(spark, rows)), "page_id", "text")
        == expected
    )


def test_non_semantic_pages_match_brute_force_ngram_counts(spark):
    rng = random.Random(0)
    shared = [random_text(-n - 1, 3 + n) for n in range(9)]
    pages = [
        [block for i, block in enumerate(shared) if rng.random() < i / 9]
        for _ in range(200)
    ]
    for page_id, blocks in enumerate(pages):
        blocks.insert(rng.randint(0, len(blocks)), random_text(f"own {page_id}", 12))
    page_tokens = [
        " ".join(f"<p> {block}" for block in blocks).split() for blocks in pages
    ]
    ngrams = [
        [tuple(tokens[i : i + 6]) for i in range(len(tokens) - 5)]
        for tokens in page_tokens
    ]
    doc_freqs = Counter(g for page_ngrams in ngrams for g in set(page_ngrams))
    expected = []
    for blocks, page_ngrams in zip(pages, ngrams):
        covered = {
            i + n
            for i, g in enumerate(page_ngrams)
            if doc_freqs[g] >= 80
            for n in range(6)
        }
        ends = np.cumsum([len(block.split()) + 1 for block in blocks])
        spans = (range(start + 1, end) for start, end in pairwise([0, *ends]))
        coverage = (np.mean([i in covered for i in span]) for span in spans)
        expected.append(
            "\n".join(block for block, ratio in zip(blocks, coverage) if ratio < 0.8)
        )
    rows = [(n, "//a", "<p>" + "<p>".join(blocks)) for n, blocks in enumerate(pages)]
    texts = extract_main_text(make_pages_df(spark, rows), shard_bytes=1)
    assert sorted_rows(texts, "page_id", "text") == list(enumerate(expected))


def test_duplicate_pages_keep_article_text(spark):
    articles = [random_text(0, 30)] * 3 + [random_text(1, 30)]
    rows = [
        (n, "//a.example", make_non_semantic_page(text, 0))
        for n, text in enumerate(articles)
    ]
    rows += [(n, "//b.example", f"<p>{articles[0]}") for n in (4, 5)]
    texts = extract_main_text(make_pages_df(spark, rows))
    assert sorted_rows(texts, "page_id", "text") == list(
        enumerate([*articles, *articles[:2]])
    )


def test_extracts_articles_from_sample_pages_with_single_parse(spark, small_dir):
    expected = []
    for page_id, url, page in sorted_rows(load(small_dir, "pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(raw).split()) for raw in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    texts = queries.page_texts(spark, small_dir)
    assert sorted_rows(texts) == expected
    assert (
        get_executed_plan(texts).partition("Initial Plan")[0].count("MapInArrow") == 1
    )


def test_edge_case_rows(spark):
    rows = [(n, None if n == 5 else f"//h{n}", page) for n, page in EDGE_CASE_ROWS]
    texts = extract_main_text(with_conflicting_columns(make_pages_df(spark, rows)))
    assert_same_rows(
        sorted_rows(texts),
        [(n, url, " ".join((p or "").split())) for n, url, p in rows],
    )


def test_empty_table(spark):
    assert sorted_rows(extract_main_text(make_pages_df(spark, []))) == []
