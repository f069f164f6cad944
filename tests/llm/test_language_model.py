import math
import random
from collections import Counter, defaultdict

import pytest

from tagloom.llm import queries, runs
from tagloom.llm.language_model import fit_and_score, fit_language_model, score_texts
from tagloom.llm.routing import Routes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    in_fold,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, load, sorted_rows, plan_nodes_with_column

BOUNDARY_TOKEN = " "


class ReferenceTree:
    """Dictionary-based reference context tree, built from every n-gram in the corpus."""

    def __init__(self, texts, depth: int, min_count: int):
        self.depth, self.states = depth, {}
        next_counts = defaultdict(Counter)
        for text in texts:
            tokens = [BOUNDARY_TOKEN, *split_words(text), BOUNDARY_TOKEN]
            for i in range(1, len(tokens)):
                for length in range(min(depth, i) + 1):
                    next_counts[tuple(tokens[i - length : i])][tokens[i]] += 1
        self.counts = next_counts.pop((), Counter())
        self.n_tokens = self.counts.total()
        for context in sorted(next_counts, key=len):
            n = next_counts[context].total()
            probs = {
                w: (c - 0.75) / n
                for w, c in next_counts[context].items()
                if c >= min_count
            }
            parent_probs = {word: self.probability(context[1:], word) for word in probs}
            residual = 1 - sum(probs.values())
            backoff = residual / (1 - sum(parent_probs.values()))
            gain = sum(p * math.log(p / parent_probs[w]) for w, p in probs.items())
            if (
                n * (gain + residual * math.log(backoff))
                > len(probs) * math.log(self.n_tokens) / 2
            ):
                self.states[context] = probs, backoff

    def probability(self, context: tuple, word: str) -> float:
        if not context:
            return (self.counts[word] + 0.1) / (
                self.n_tokens + 0.1 * (len(self.counts) + 1)
            )
        probs, backoff = self.states.get(context, ({}, 1))
        return probs.get(word) or backoff * self.probability(context[1:], word)

    def report(self, doc_id, text) -> tuple:
        tokens = [BOUNDARY_TOKEN, *split_words(text), BOUNDARY_TOKEN]
        ngrams = [
            (tuple(tokens[max(i - self.depth, 0) : i]), w) for i, w in enumerate(tokens)
        ]
        return (
            doc_id,
            len(tokens) - 1,
            sum(word in self.counts for word in tokens[1:]),
            sum(math.log10(self.probability((), word)) for word in tokens[1:]),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams[1:]),
        )


def generate_phrases(seed: int) -> str:
    """Generate synthetic text where the word after "of the" depends on the word before it."""
    rng = random.Random(seed)
    phrases = [
        "Top of the hill",
        "end of the day",
        "the",
        "of",
        f"w{rng.randrange(300)}",
        "x y",
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(25)))


TRAINING_ROWS = [(n, generate_phrases(n)) for n in range(300)]


@pytest.mark.parametrize(("n_partitions", "min_count"), [(1, 3), (7, 3), (7, 40)])
def test_scores_match_reference_regardless_of_partitioning(
    spark, n_partitions, min_count
):
    rows = [*TRAINING_ROWS, *EDGE_CASE_ROWS[:6], *EDGE_CASE_ROWS[7:]]
    docs = with_conflicting_columns(make_docs_df(spark, rows)).repartition(n_partitions)
    model = fit_language_model(docs, max_context=3, min_count=min_count)
    reference = ReferenceTree((text for _, text in rows), 3, min_count)
    assert model.tree.n_contexts == [
        sum(len(c) == n for c in reference.states) for n in (1, 2, 3)
    ]
    eval_rows = [*((n, generate_phrases(n)) for n in range(290, 330)), *EDGE_CASE_ROWS]
    result = score_texts(
        with_conflicting_columns(make_docs_df(spark, eval_rows)), model
    )
    assert_same_rows(sorted_rows(result), [reference.report(*row) for row in eval_rows])


def test_learns_phrase_seen_four_times_in_a_million_tokens(spark):
    texts = ["a b " * 500] * 1_050 + ["quite seldom said"] * 4
    model = fit_language_model(make_docs_df(spark, enumerate(texts)), max_context=1)
    reference = ReferenceTree(texts, 1, 4)
    assert ("seldom",) in reference.states and model.tree.n_contexts == [
        len(reference.states)
    ]
    eval_rows = [(1, "quite seldom said"), (2, "seldom a b")]
    result = score_texts(make_docs_df(spark, eval_rows), model)
    assert_same_rows(sorted_rows(result), [reference.report(*row) for row in eval_rows])


def test_scores_match_reference_with_vocabulary_join_and_many_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr("tagloom.llm.language_model._COMMON_SHARE", 0.1)
    monkeypatch.setattr("tagloom.llm.routing._TOKENS_PER_BUCKET", 200)
    model = fit_language_model(
        make_docs_df(spark, TRAINING_ROWS).repartition(5), min_count=2
    )
    reference = ReferenceTree((text for _, text in TRAINING_ROWS), 4, 2)
    assert model.tree.n_contexts == [
        sum(len(c) == n for c in reference.states) for n in (1, 2, 3, 4)
    ]
    eval_rows = [(n, generate_phrases(n)) for n in range(280, 330)]
    result = score_texts(make_docs_df(spark, eval_rows), model)
    assert_same_rows(sorted_rows(result), [reference.report(*row) for row in eval_rows])


def test_scores_match_reference_with_multi_hop_routing_and_held_out_texts(
    spark, monkeypatch
):
    monkeypatch.setattr("tagloom.llm.routing._TOKENS_PER_BUCKET", 1_500)
    monkeypatch.setattr("tagloom.llm.routing._MAX_FAN_OUT", 2)
    rows = [
        *TRAINING_ROWS,
        *((n, generate_phrases(n)) for n in range(300, 340)),
        (None, "of the"),
    ]
    docs = make_docs_df(spark, rows).repartition(6)
    model, scores = fit_and_score(docs, docs.doc_id < 300, max_context=2, min_count=2)
    assert Routes.for_tokens(model.n_tokens) == Routes(fan_out=2, n_hops=3)
    reference = ReferenceTree((text for _, text in TRAINING_ROWS), 2, 2)
    assert_same_rows(sorted_rows(scores), [reference.report(*row) for row in rows])


def test_document_tokens_are_shuffled_only_once(spark, monkeypatch):
    original_update = runs.update_blocks
    is_shuffled = []

    def spy_update_blocks(*args):
        updated = original_update(*args)
        is_shuffled.append("Exchange" in plan_nodes_with_column("nodes", updated))
        return updated

    def get_session_state():
        max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        return spark.catalog.listTables(), max_writers

    monkeypatch.setattr(runs, "update_blocks", spy_update_blocks)
    rows = [
        *TRAINING_ROWS,
        *TRAINING_ROWS[:9],
        (None, "of the"),
        (None, None),
        (1, None),
        (301, ""),
    ]
    docs = make_docs_df(spark, rows).repartition(5)
    initial_state = get_session_state()
    _, scores = fit_and_score(docs, docs.doc_id < 300, max_context=2, min_count=2)
    assert is_shuffled == [True, False, False, False]
    assert get_session_state() == initial_state
    reference = ReferenceTree((text for n, text in rows if n in range(300)), 2, 2)
    assert_same_rows(sorted_rows(scores), [reference.report(*row) for row in rows])


def test_routes_limit_fan_out_and_bucket_size():
    for n_tokens in (0, 10**6, 10**8, 10**10, 10**13):
        routes = Routes.for_tokens(n_tokens)
        assert routes.fan_out <= 512 and n_tokens / routes.n_buckets <= 1_000_000


def test_reference_tree_prunes_uninformative_contexts_and_is_normalized():
    reference = ReferenceTree((text for _, text in TRAINING_ROWS), 3, 3)
    assert ("top", "of", "the") in reference.states and (
        "hill",
        "x",
        "y",
    ) not in reference.states
    for context in reference.states:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.counts, "unknown"]
        )
        assert total == pytest.approx(1)


def test_sample_corpus(spark, small_dir):
    rows = sorted_rows(load(small_dir, "documents"), "doc_id", "text")
    unigram_model = ReferenceTree(
        (text for n, text in rows if not in_fold(n, 0, 10)), 0, 1
    )
    scores = queries.language_model_scores(spark, small_dir).toArrow()
    base_scores = sorted_rows(scores, "doc_id", "n_tokens", "n_known", "base_score")
    assert_same_rows(base_scores, [unigram_model.report(*row)[:4] for row in rows])
    assert sorted_rows(scores, "doc_id", "held_out", "train_tokens") == [
        (n, in_fold(n, 0, 10), unigram_model.n_tokens) for n, _ in rows
    ]
    held_out = scores.filter(scores["held_out"])
    assert sum(held_out["score"].to_pylist()) > 0.97 * sum(
        held_out["base_score"].to_pylist()
    )


def test_empty_tables(spark):
    model = fit_language_model(make_docs_df(spark, []))
    assert sorted_rows(score_texts(make_docs_df(spark, []), model)) == []
    assert sorted_rows(score_texts(make_docs_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0)
    ]
