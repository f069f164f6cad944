import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagloom.llm import queries, simhash
from tagloom.llm.components import connected_components
from tagloom.llm.gray_index import GrayIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    random_text,
    make_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, load, sorted_rows


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(hashes, max_distance: int) -> set[frozenset]:
    unvisited, components = set(hashes), set()
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                h
                for h in unvisited
                if ((h ^ member) % 2**64).bit_count() <= max_distance
            }
            members += neighbours
            unvisited -= neighbours
        components.add(frozenset(members))
    return components


def reference_groups(rows) -> list[tuple]:
    doc_hashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = []
    for component in reference_components((h for _, h in doc_hashes), 2):
        members = [(doc_id, h) for doc_id, h in doc_hashes if h in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        groups += [(doc_id, f"{h:016x}", min_doc_id) for doc_id, h in members]
    return groups


def to_component_sets(components_df) -> set[frozenset]:
    pairs = sorted_rows(components_df)
    return {
        frozenset(node for node, label in pairs if label == component_id)
        for component_id in dict(pairs).values()
    }


def make_clustered_hashes(n: int) -> list[int]:
    """Generate hashes with a third within a few bits of one centre and the rest in small clusters."""
    rng = random.Random(n)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n // 8))]
    hashes = set()
    for i in range(n):
        flipped_bits = rng.sample(range(64), rng.randrange(5))
        hashes.add(
            (rng.choice(centres) if i % 3 else centres[2])
            ^ sum(1 << b for b in flipped_bits)
        )
    return sorted(hashes)


@given(
    st.lists(st.none() | st.text("aAbÉ \t\n\x0b\x1c\xa0😀", max_size=20), min_size=1)
)
def test_fingerprints_match_reference(texts):
    actual = simhash.simhashes(pa.array(texts, pa.string())).view(np.uint64)
    assert actual.tolist() == [reference_simhash(text) for text in texts]


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    codes_df = spark.range(-128, 128).select(F.shiftleft("id", 56).alias("code"))
    sorted_codes = [
        row.code for row in codes_df.orderBy(simhash.gray_rank(F.col("code"))).collect()
    ]
    assert [code >> 56 & 255 for code in sorted_codes] == [
        n ^ n >> 1 for n in range(256)
    ]


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_gray_index_finds_exactly_the_pairs_within_max_distance(max_distance):
    hashes = np.array(make_clustered_hashes(900), np.uint64)
    actual = [
        pair
        for batch in GrayIndex(hashes).search(hashes, max_distance)
        for pair in zip(*batch)
    ]
    within_distance = np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    assert sorted(actual) == list(zip(*np.nonzero(within_distance)))


@pytest.mark.parametrize(("max_distance", "page_size"), [(2, 16), (3, 200)])
def test_components_include_edges_across_pages(spark, max_distance, page_size):
    hashes = np.array(make_clustered_hashes(900), np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(spark, "fingerprint long", zip(hashes))
    components_df = simhash.fingerprint_components(
        fingerprints_df, max_distance, page_size
    )
    assert to_component_sets(components_df) == {
        c for c in reference_components(hashes, max_distance) if len(c) > 1
    }


def test_connected_components_of_chain_star_and_clique(spark):
    edges = [*zip(range(60), range(1, 61)), *((999, leaf) for leaf in range(100, 400))]
    edges += [*combinations(range(-9, -1), 2), (5, 4), (70, 70)]
    components_df = connected_components(make_df(spark, "left long, right long", edges))
    expected = range(61), [999, *range(100, 400)], range(-9, -1), [70]
    assert to_component_sets(components_df) == set(map(frozenset, expected))


def test_sample_corpus_groups_match_reference(spark, small_dir):
    expected = reference_groups(
        sorted_rows(load(small_dir, "documents"), "doc_id", "text")
    )
    assert_same_rows(sorted_rows(queries.simhash_groups(spark, small_dir)), expected)


def test_edge_case_groups_match_reference(spark):
    groups_df = simhash.near_duplicate_groups(
        with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(sorted_rows(groups_df), reference_groups(EDGE_CASE_ROWS))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(1, 5_000)
    rows = [
        *EDGE_CASE_ROWS,
        (None, text),
        (None, f"{text} more"),
        (20, "ONE"),
        (None, "one"),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [i for (i,) in sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
    ]


def test_empty_table(spark):
    assert sorted_rows(simhash.near_duplicate_groups(make_docs_df(spark, []))) == []
