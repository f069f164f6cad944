import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagloom.operators import lexicon
from tagloom.plans import documents, documents_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    utc_datetime,
    load,
    sorted_rows,
    run_sql,
)


@pytest.fixture
def posts(tables):
    tables.add(
        "lexicon",
        "term language kind",
        *((term, "en", "stop") for term in ("The", "the", "are", "i", "it", ",")),
        *((term, "en", "positive") for term in ("Fantastic", "fantastic", "wicked")),
        *((term, "en", "negative") for term in ("hate", "wicked")),
        ("für", "de", "stop"),
        ("schön", "de", "positive"),
    )
    # Synthetic posts.
    rows = [
        ("glad", "en", "The red boots are FANTASTIC. Red, red boots!", utc_datetime(1)),
        ("cross", None, "I hate it, hate the wicked zip's teeth", utc_datetime(3)),
        ("german", "de", "Schön FÜR the café fans 🙂 fantastic", utc_datetime(2)),
        ("foreign", "xx", "the fantastic", utc_datetime(3)),
        ("blank", "en", " … ", utc_datetime(1)),
        ("none", "en", None, utc_datetime(3)),
        ("long", "en", " ".join(f"w{n % 700}" for n in range(20_000)), utc_datetime(1)),
        ("many", "en", ", ".join("zyxwvutsrqpoé"), utc_datetime(1)),
    ]
    tables.add("text_docs", "doc_id language text received_at", *rows, *rows[:2])
    return tables


def test_key_phrases_are_scored_by_degree_over_frequency(spark, posts):
    phrases_df = documents.key_phrases(spark, posts.dir)
    assert_matches_sql(phrases_df, posts.dir, documents_sql.KEY_PHRASES)
    assert sorted_rows(
        phrases_df.filter("doc_id = 'glad'"), "rank", "phrase", "score"
    ) == [
        (1, "red boots", pytest.approx(5 / 3 + 2)),
        (2, "red", pytest.approx(5 / 3)),
        (3, "fantastic", 1.0),
    ]


def test_sentiment_counts_lexicon_matches_in_post_language(spark, posts):
    assert sorted_rows(documents.sentiment_score(spark, posts.dir)) == [
        ("blank", 0, 0.5, "positive"),
        ("cross", 4, 2 / 6, "negative"),
        ("foreign", 0, 0.5, "positive"),
        ("german", 1, 2 / 3, "positive"),
        ("glad", 1, 2 / 3, "positive"),
        ("long", 0, 0.5, "positive"),
        ("many", 0, 0.5, "positive"),
        ("none", None, None, None),
    ]


def test_enrichment_rerun_adds_only_new_posts(spark, posts, output_dir):
    documents.enrich_documents(spark, posts.dir, output_dir)
    posts.add("text_docs", "doc_id text", ("late", "wicked boots"))
    enriched_df = documents.enrich_documents(
        spark, posts.dir, output_dir, backfill_before=None
    )
    assert_matches_sql(enriched_df, posts.dir, documents_sql.ENRICH_DOCUMENTS)


def test_large_lexicon_join_fallback_gives_same_result(spark, posts, monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_INLINE_TERMS", 1)
    enriched_df = documents.enrich_documents(spark, posts.dir, backfill_before=None)
    assert_matches_sql(enriched_df, posts.dir, documents_sql.ENRICH_DOCUMENTS)
    scores_df = documents.sentiment_score(spark, posts.dir)
    assert_matches_sql(scores_df, posts.dir, documents_sql.SENTIMENT_SCORE)


def test_approx_frequent_phrases_has_no_false_negatives(spark, large_dir):
    rows = sorted_rows(load(large_dir, "text_docs"), "doc_id", "language")
    language_by_doc = {doc_id: language or "en" for doc_id, language in rows}
    doc_counts = Counter(language_by_doc.values())
    phrases = sorted_rows(
        run_sql(large_dir, documents_sql.KEY_PHRASES), "doc_id", "phrase"
    )
    exact_counts = Counter(
        (language_by_doc[doc_id], phrase) for doc_id, phrase in phrases
    )

    actual = sorted_rows(documents.approx_frequent_phrases(spark, large_dir))
    frequent_phrases = {
        key for key, count in exact_counts.items() if count >= 0.01 * doc_counts[key[0]]
    }
    assert frequent_phrases and frequent_phrases <= {row[:2] for row in actual}
    for language, phrase, n_docs, estimate in actual:
        assert n_docs == doc_counts[language]
        assert abs(estimate - exact_counts[language, phrase]) <= 0.0025 * n_docs
        assert exact_counts[language, phrase] >= 0.005 * n_docs


def solve_word_graph(words: list[str]) -> dict[str, float]:
    edges = {pair for pair in itertools.pairwise(words) if pair[0] != pair[1]}
    word_to_idx = {word: idx for idx, word in enumerate(sorted(set().union(*edges)))}
    adjacency = np.zeros((len(word_to_idx), len(word_to_idx)))
    for left, right in edges:
        adjacency[word_to_idx[left], word_to_idx[right]] = adjacency[
            word_to_idx[right], word_to_idx[left]
        ] = 1
    coefficients = np.eye(len(word_to_idx)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(word_to_idx, np.linalg.solve(coefficients, np.full(len(word_to_idx), 0.15)))
    )


def test_keyword_scores_match_exact_textrank_solution(spark, tables, small_dir):
    texts = [
        *load(small_dir, "documents")["text"].to_pylist()[:60],
        " ".join(f"hub leaf{n}" for n in range(1500)),
        " ".join(f"link{n}" for n in range(300)),
        *("a the b", "Same same the same", "the", "", None),
    ]
    tables.add("documents", "doc_id text", *enumerate(texts))
    tables.add("documents", "doc_id text", (-1, "…"))
    tables.add("lexicon", "term language", ("THE", "en"), ("a", "fr"), kind="stop")
    keywords_by_doc = defaultdict(list)
    for doc_id, rank, word, score in sorted_rows(
        documents.rank_keywords(spark, tables.dir)
    ):
        keywords_by_doc[doc_id].append((word, score))
        assert rank == len(keywords_by_doc[doc_id])
    for doc_id, text in enumerate(texts):
        words = [word.lower() for word in re.findall(r"[^\W_]+", text or "")]
        expected = solve_word_graph([word for word in words if word != "the"])
        scores = [score for _, score in keywords_by_doc[doc_id]]
        assert scores == pytest.approx(
            sorted(expected.values(), reverse=True)[:10], rel=1e-5
        )
        assert scores == pytest.approx(
            [expected[word] for word, _ in keywords_by_doc[doc_id]], rel=1e-5
        )


def test_sentiment_model_is_accurate_on_holdout_posts(spark, large_dir):
    ratings = dict(sorted_rows(load(large_dir, "text_docs"), "doc_id", "rating"))
    holdout_df = documents.train_sentiment(spark, large_dir).filter(
        "NOT is_training AND score >= 0"
    )
    predictions = sorted_rows(holdout_df, "doc_id", "sentiment")
    assert (
        np.mean(
            [
                label == ratings[doc_id]
                for doc_id, label in predictions
                if ratings[doc_id]
            ]
        )
        >= 0.8
    )


def test_sentiment_model_ignores_case_and_ratings_after_cutoff(spark, tables):
    tables.add(
        "text_docs",
        "doc_id text rating posted_at",
        ("1", "good", "positive", utc_datetime(1)),
        ("2", "not good", "negative", utc_datetime(2, 29, 23, 59)),
        ("3", "NOT Good", "positive", utc_datetime(3)),
        ("4", "unheard", "mixed", utc_datetime(1)),
        ("5", None, "positive", utc_datetime(1)),
    )
    predictions = sorted_rows(documents.train_sentiment(spark, tables.dir))
    assert [(row[1], row[3]) for row in predictions] == [
        (True, "positive"),
        (True, "negative"),
        (False, "negative"),
        (False, "positive"),
        (False, None),
    ]
    assert [row[2] for row in predictions[2:]] == [predictions[1][2], 0.5, None]


def test_brand_sentiment_counts_each_post_once_per_phrase(spark, tables):
    terms = ("is", "stop"), ("good", "positive"), ("bad", "negative")
    tables.add("lexicon", "term kind", *terms, language="en")
    # Synthetic posts.
    posts = [
        ("1", "A", "Box is good"),
        ("2", "A", "box is bad. Box"),
        ("3", None, "box"),
    ]
    tables.add("text_docs", "doc_id brand text", *posts, posts[0], ("4", "a", "box"))
    assert_same_rows(
        sorted_rows(documents.brand_phrase_sentiment(spark, tables.dir)),
        [
            ("", 1, "box", 1, 1, 0.5),
            ("A", 1, "box", 2, 1, 0.5),
            ("A", 2, "bad", 1, 0, 1 / 3),
            ("A", 3, "good", 1, 1, 2 / 3),
            ("a", 1, "box", 1, 1, 0.5),
        ],
    )
