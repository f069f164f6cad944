import math
import struct
from collections import Counter

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from tagloom.llm import imatch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    get_executed_plan,
    random_text,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sorted_rows

ROWS = [(100 + n, f"The {random_text(n, 120, 5_000)} only{n}") for n in range(150)]
IDF_RANGE = {"min_idf": math.log(10), "max_idf": math.log(100)}


def hash_longs(*longs: int, seed: int = 42) -> int:
    for value in longs:
        seed = xxhash.xxh64_intdigest(struct.pack("<q", value), seed)
    return seed


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_terms(text: str | None) -> set[int]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()) or [text or ""]
    return {
        to_signed_int64(xxhash.xxh64_intdigest(word.encode(), 42)) for word in words
    }


def reference_fingerprint(text: str | None, lexicon: set[int]) -> str:
    terms = sorted(reference_terms(text) & lexicon)
    if not terms:
        return f"~{xxhash.xxh64_intdigest((text or '').encode(), 42):X}" + "." * 72
    signatures = [f"{hash_longs(*terms):X}"]
    for draw in range(imatch.N_DRAWS):
        seed = xxhash.xxh64_intdigest(struct.pack("<i", draw), 42)
        for rate in imatch.SAMPLE_RATES:
            sampled = [
                t
                for t in terms
                if to_signed_int64(hash_longs(t, seed=seed)) + 2**63 < rate * 2**64
            ]
            signatures.append(f"{hash_longs(*sampled):X}"[-8:] if sampled else "")
    return ".".join(signatures)


@pytest.fixture(scope="module")
def lexicon(spark):
    return imatch.fit_lexicon(make_docs_df(spark, ROWS), **IDF_RANGE)


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_freqs = Counter(term for _, text in ROWS for term in reference_terms(text))
    expected = [
        (term, math.log(150 / n)) for term, n in doc_freqs.items() if 1.5 <= n <= 15
    ]
    assert_same_rows(sorted_rows(lexicon), expected)
    assert 0 < len(expected) < len(doc_freqs) - 150


@pytest.mark.parametrize("max_shipped_terms", [10_000, 0])
def test_fingerprints_match_reference_with_broadcast_or_join(
    spark, lexicon, max_shipped_terms
):
    rows = [*ROWS[:30], *EDGE_CASE_ROWS]
    terms = {term for (term,) in sorted_rows(lexicon, "term")}
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    result = imatch.add_fingerprint(docs, lexicon, max_shipped_terms=max_shipped_terms)
    assert sorted(result.columns) == sorted(docs.columns)
    expected = [(doc_id, reference_fingerprint(text, terms)) for doc_id, text in rows]
    assert_same_rows(sorted_rows(result, "doc_id", "fingerprint"), expected)


def test_singleton_term_does_not_change_fingerprint_in_small_corpus(spark):
    docs = make_docs_df(spark, [*ROWS, (1, f"{ROWS[0][1]} stray")])
    result = imatch.add_fingerprint(
        docs.where("doc_id IN (1, 100)"), imatch.fit_lexicon(docs)
    )
    ((fingerprint,),) = set(sorted_rows(result, "fingerprint"))
    assert not fingerprint.startswith(imatch.NO_LEXICON_MARKER)


def test_similarity_decreases_with_edit_size(spark, lexicon):
    pairs = []
    for (_, text), (_, other_text) in zip(ROWS[:60], ROWS[1:]):
        words, other_words = text.split(), other_text.split()
        pairs.append((0, text, " ".join([*reversed(words), "the", "unheard"]).upper()))
        pairs += [
            (n, text, " ".join(words[:-n] + other_words[-n:]))
            for n in (2, 60, len(words))
        ]
    pairs_df = make_df(spark, "n_edited int, text string, edited string", pairs)
    result = imatch.add_fingerprint(
        imatch.add_fingerprint(pairs_df, lexicon), lexicon, "edited", "new"
    )
    means = result.groupBy("n_edited").agg(
        F.avg(imatch.fingerprint_similarity("fingerprint", "new"))
    )
    equivalent, small_edit, half_edited, unrelated = (
        mean for _, mean in sorted_rows(means)
    )
    assert (
        equivalent == 1
        and small_edit > 0.6
        and 0.3 > half_edited > 0.04
        and unrelated < 0.01
    )


def test_plan_has_no_python_udf_join_or_per_row_lexicon(spark, lexicon):
    plan = get_executed_plan(
        imatch.add_fingerprint(make_docs_df(spark, ROWS[:3]), lexicon)
    )
    assert not regex.search("Python|Arrow|Pandas|Join|slots#", plan)


def test_empty_tables(spark):
    empty_lexicon = imatch.fit_lexicon(make_docs_df(spark, []))
    assert (
        sorted_rows(imatch.add_fingerprint(make_docs_df(spark, []), empty_lexicon))
        == []
    )
    result = imatch.add_fingerprint(make_docs_df(spark, ROWS[:1]), empty_lexicon)
    assert sorted_rows(result, "fingerprint") == [
        (reference_fingerprint(ROWS[0][1], set()),)
    ]
