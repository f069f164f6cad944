import random

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import queries, queries_sql
from tagloom.llm.decontamination import find_contamination, remove_contamination
from tagloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    random_text,
    make_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, load, recorded_writes, sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
COLUMNS = "doc_id", "n_words", "n_hit", "item_ids"
# A synthetic benchmark question.
BENCHMARK_ITEM = "Which of these twelve small green birds can fly backwards in winter?"


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


def word_ngrams(words, width) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def reference_hits(rows, items, window_words) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        words, hit_positions, item_ids = split_words(text, WORD_PATTERN), set(), set()
        for item_id, item_text in items:
            if width := min(
                window_words, len(item_words := split_words(item_text, WORD_PATTERN))
            ):
                item_ngrams = set(word_ngrams(item_words, width))
                for start in (
                    i
                    for i, ngram in enumerate(word_ngrams(words, width))
                    if ngram in item_ngrams
                ):
                    hit_positions.update(range(start, start + width))
                    item_ids.update([] if item_id is None else [str(item_id)])
        results.append((doc_id, len(words), len(hit_positions), sorted(item_ids)))
    return results


sequences = st.lists(st.integers(0, 2), max_size=12)


@given(st.lists(st.tuples(sequences, st.integers(1, 4)), max_size=4), sequences)
def test_automaton_finds_longest_matches_and_windows(items, tokens):
    automaton = SuffixAutomaton(
        [words for words, _ in items], [width for _, width in items]
    )
    for end, (state, match_length) in enumerate(automaton.longest_matches(tokens), 1):
        suffixes = {n: tuple(tokens[end - n : end]) for n in range(1, end + 1)}
        shared_lengths = [
            n
            for n, suffix in suffixes.items()
            for words, _ in items
            if suffix in word_ngrams(words, n)
        ]
        assert match_length == max(shared_lengths, default=0)
        ending_windows = list(automaton.windows_ending(state, match_length))
        matched_items = {
            item
            for _, windows in ending_windows
            for item in automaton.items_of(windows)
        }
        assert matched_items == {
            i for i, (w, n) in enumerate(items) if suffixes.get(n) in word_ngrams(w, n)
        }
        assert [width for width, _ in ending_windows[:1]] == sorted(
            items[i][1] for i in matched_items
        )[-1:]


@pytest.mark.parametrize("automaton_bytes", [10_000, 150])
def test_single_and_multi_pass_hits_match_brute_force(spark, automaton_bytes):
    rng = random.Random(0)
    rows = [(n, random_text(n, rng.randrange(40), 5)) for n in range(150)]
    items = [(n, random_text(-n - 1, rng.randrange(2, 12), 5)) for n in range(20)]
    result = find_contamination(
        make_docs_df(spark, rows),
        make_benchmark_df(spark, items),
        window_words=5,
        automaton_bytes=automaton_bytes,
    )
    assert sorted_rows(result, *COLUMNS) == reference_hits(rows, items, 5)


def test_large_benchmark_materializes_automata_but_not_documents(spark):
    items = [(n, random_text(n, 12)) for n in range(9)]
    docs = make_docs_df(spark, [(1, " ".join(text for _, text in items))])
    with recorded_writes() as written_dfs:
        result = find_contamination(
            docs, make_benchmark_df(spark, items), automaton_bytes=200
        )
    assert sorted_rows(result, "n_hit") == [(9 * 12,)]
    assert [df.columns for df in written_dfs] == [["matcher"]]


def test_sample_corpus_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, load(small_dir, name))
        expected = connection.sql(queries_sql.BENCHMARK_OVERLAP).to_arrow_table()
    result = queries.benchmark_overlap(spark, small_dir)
    assert result.columns == expected.column_names
    assert sorted_rows(result) == sorted_rows(expected)
    assert any(expected["contaminated"].to_pylist())


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, "..."),
        (None, "ONE"),
        (10, "Same-row"),
        (10, "same row"),
        (9, "twice"),
    ]
    items.append((11, EDGE_CASE_ROWS[6][1][-9_000:]))
    result = find_contamination(
        with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS)),
        with_conflicting_columns(make_benchmark_df(spark, items)),
    )
    assert_same_rows(
        sorted_rows(result, *COLUMNS), reference_hits(EDGE_CASE_ROWS, items, 10)
    )


def test_item_coverage_threshold_allows_shorter_matches(spark):
    docs = make_docs_df(
        spark, [(1, "so, which of these twelve small green"), (2, "which of these")]
    )
    result = find_contamination(
        docs, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]), item_coverage=0.5
    )
    assert sorted_rows(result, "doc_id", "hit_spans", "longest_match") == [
        (1, [[1, 7]], 6),
        (2, [], 0),
    ]


def test_removes_contaminated_spans_and_preserves_clean_documents(spark):
    filler = random_text(1, 30)
    benchmark = make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    nested = f"{filler} Which of these twelve small green {BENCHMARK_ITEM} birds can fly backwards in winter"
    rows = [
        (1, f"Ça: {BENCHMARK_ITEM.upper()}\n{filler}"),
        (2, f"{BENCHMARK_ITEM} None."),
        (3, filler),
        (4, None),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, [*rows, (5, nested)]))
    cleaned_df = remove_contamination(docs, benchmark)
    assert cleaned_df.columns == docs.columns
    assert sorted_rows(cleaned_df, "doc_id", "text")[:3] == [
        (1, f"Ça: …?\n{filler}"),
        *rows[2:],
    ]
    assert set(sorted_rows(cleaned_df, "n_words", "a.b")) == {("n_words", "a.b")}
    assert sorted_rows(find_contamination(cleaned_df, benchmark), "n_hit") == [(0,)] * 4


def test_empty_tables(spark):
    assert (
        sorted_rows(
            find_contamination(
                make_docs_df(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
            )
        )
        == []
    )
    result = find_contamination(
        make_docs_df(spark, [(1, BENCHMARK_ITEM)]), make_benchmark_df(spark, [])
    )
    assert sorted_rows(result, *COLUMNS) == [(1, 12, 0, [])]
