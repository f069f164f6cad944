import hashlib
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.periodic_runs import SquareCatcher, find_periodic_runs
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, plan_of, sorted_rows


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_words: int = 24, min_repeats: int = 3) -> list[tuple]:
    """Find periodic runs by brute force, trying every period in ascending order."""
    word_ids = np.unique(np.array(list(words), object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(word_ids) // min_repeats + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        is_long = ends - starts + period >= max(min_words, min_repeats * period)
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def reference_report(doc_id, words: list[str]) -> tuple:
    runs = reference_runs(words)
    dropped = {i for start, n, period in runs for i in range(start + period, start + n)}
    top_run = min(runs, key=lambda run: -Fraction(run[1], run[2]), default=None)
    texts = (
        "".join("{},{},{}\n".format(*run) for run in runs),
        " ".join(word for i, word in enumerate(words) if i not in dropped),
    )
    metrics = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    return (
        doc_id,
        len(runs),
        *metrics,
        *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
    )


REPETITIVE_TEXTS = st.recursive(
    st.text("abc", max_size=5),
    lambda parts: st.lists(st.tuples(parts, st.integers(1, 7)), max_size=3).map(
        lambda repeated: "".join(part * n for part, n in repeated)[:900]
    ),
)


@settings(max_examples=600)
@given(REPETITIVE_TEXTS, st.integers(1, 50), st.integers(3, 5), st.integers(0, 900))
def test_incremental_runs_match_brute_force(words, min_words, min_repeats, pos):
    detector = SquareCatcher(min_words, min_repeats)
    assert detector.extend(words[:pos]).runs() == reference_runs(
        words[:pos], min_words, min_repeats
    )
    assert detector.extend(words[pos:]).runs() == reference_runs(
        words, min_words, min_repeats
    )


def test_detects_minimum_length_runs_at_any_offset():
    for period in [*range(1, 19), 31, 32, 33, 63, 64, 65]:
        length = max(24, 3 * period)
        for start in range(70):
            words = [*range(-start, 0), *(i % period for i in range(length))]
            assert SquareCatcher().extend([*words, "end"]).runs() == [
                (start, length, period)
            ]
            assert SquareCatcher().extend(words[:-1]).runs() == []


def test_comparison_count_is_bounded_on_long_partial_matches():
    class Word(str):
        n_compared = 0
        __hash__ = str.__hash__

        def __eq__(self, other):
            Word.n_compared += 1
            return str.__eq__(self, other)

    words = [Word(letter) for letter in ("a" * 20_000 + "b") * 3]
    assert SquareCatcher().extend(words).runs() == [
        (0, 20_000, 1),
        (0, 60_003, 20_001),
        (20_001, 20_000, 1),
        (40_002, 20_000, 1),
    ]
    assert Word.n_compared < 30 * len(words)


def test_nested_overlapping_and_tied_runs(spark):
    texts = [
        "go " * 30 + "stop " + "go " * 30,
        "x " + ("a " * 25 + "b\n") * 4 + "y",
        "a b " * 15 + "b a b " * 10,
        "One one " * 12 + "é\xa0é " * 23,
    ]
    rows = [*enumerate(texts, 100), *EDGE_CASE_ROWS[:6], *EDGE_CASE_ROWS[7:]]
    report = queries.repetition_report(
        with_conflicting_columns(make_docs_df(spark, rows))
    )
    assert "Exchange" not in plan_of(report)
    assert_same_rows(
        sorted_rows(report), [reference_report(n, split(text)) for n, text in rows]
    )


def test_collapses_long_text_and_preserves_other_columns(spark):
    passage = random_text("long", 50_000)
    docs = with_conflicting_columns(
        make_docs_df(spark, [(1, f"first {passage} {passage}\t{passage}")])
    )
    (row,) = (
        find_periodic_runs(docs.withColumn("runs", docs.doc_id)).toArrow().to_pylist()
    )
    assert row["runs"] == [{"start": 1, "length": 150_000, "period": 50_000}]
    assert row["collapsed"] == f"first {passage}"
    assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_empty_tables_and_invalid_min_repeats(spark):
    assert sorted_rows(queries.repetition_report(make_docs_df(spark, []))) == []
    with pytest.raises(ValueError, match="at least 3"):
        find_periodic_runs(make_docs_df(spark, []), min_repeats=2)
