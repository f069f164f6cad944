import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagloom.llm import packing, queries, tokens
from tagloom.llm.genetic import Island
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load, sorted_rows

CHUNK_COLUMNS = "doc_id", "piece", "start", "length", "ids_crc32"
TEXT_FRAGMENTS = [
    *" \n\t.'<|é日1😀\xa0 \x1c",
    "  ",
    "the",
    "'s",
    "'ll",
    "я",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.default_tokenizer_file()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_file):
    tokenizer_json = Path(tokenizer_file).with_name(request.param).read_text()
    return tokens.CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_chunks(rows, tokenizer_file: str, limit: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(
            range(len(ids) % limit or limit, len(ids) + 1, limit)
        ):
            chunk_ids = ids[max(end - limit, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk_ids)}I", *chunk_ids))
            chunks.append(
                (doc_id, chunk_index, end - len(chunk_ids), len(chunk_ids), checksum)
            )
    return chunks


def count_sequences(packed, limit: int) -> int:
    """Count the packed sequences, asserting that none has gaps or overlaps or exceeds `limit`."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == next_offsets[sequence_id] and offset + length <= limit
        next_offsets[sequence_id] += length
    return len(next_offsets)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_caching_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts), 2)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    encoder = encoders[0]
    texts = pa.array(["some words to forget, and some more"])
    expected = encoder.encode(texts, 2)[0].tolist()
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED", 2)
    monkeypatch.setattr(tokens, "_FORGET_AFTER", 3)
    encoder.encode(pa.array(["quite", "different", "ones"]), 2)
    assert encoder.encode(texts, 2)[0].tolist() == expected


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.text("ab"))
def test_offspring_contain_every_item_exactly_once(sizes, seed):
    island = Island(sizes, 20, seed)
    baseline, variant = island.founders(2)
    singleton_bins = island.packing_of([item] for item in range(len(sizes)))
    children = (
        variant,
        island.crossover(singleton_bins, baseline),
        island.mutate(variant),
    )
    for child in (*children, island.crossover(baseline, variant)):
        assert sorted(item for _, items in child for item in items) == list(
            range(len(sizes))
        )
        assert (
            child == island.packing_of(items for _, items in child)
            and child[0].room >= 0
        )


def test_crossover_injects_full_bins_and_reinserts_displaced_items_by_best_fit():
    island = Island([6, 4, 3, 5, 2], 10, "")
    receiver, donor = map(
        island.packing_of, ([[0, 2], [1, 3], [4]], [[0, 1], [2], [3, 4]])
    )
    assert island.crossover(receiver, donor) == [(0, (0, 1)), (0, (4, 3, 2))]


def test_genetic_search_improves_on_initial_population(spark):
    # Only two or three of these items fit in a bin, which is where best fit wastes the most space.
    sizes = random.Random(1).choices(range(250, 501), k=300)
    chunks = make_df(spark, "length int", zip(sizes))
    config = packing.SearchConfig(islands=4, epochs=3, generations=150, population=5)
    packed = packing.pack_pieces(chunks, max_tokens=1_000, search=config)
    initial_population = Island(sizes, 1_000, "").founders(20)
    assert count_sequences(packed, 1_000) <= min(map(len, initial_population)) - 3


def test_default_search_beats_best_fit_on_full_pool(spark):
    sizes = random.Random(1).choices(
        range(250, 501), k=packing.SearchConfig().pool_size
    )
    packed = packing.pack_pieces(
        make_df(spark, "length int", zip(sizes)), max_tokens=1_000
    )
    best_fit = Island(sizes, 1_000, "").best_fit([], range(len(sizes)))
    assert count_sequences(packed, 1_000) <= 0.98 * len(best_fit)


def brute_force_min_bins(
    sizes: list[int], free_space: tuple[int, ...], capacity: int
) -> int:
    """Return the minimum number of bins by trying every bin for every item."""
    if not sizes:
        return len(free_space)
    states = (
        (*free_space[:i], free - sizes[0], *free_space[i + 1 :])
        for i, free in enumerate(free_space)
    )
    states = [
        *(state for state in states if min(state) >= 0),
        (*free_space, capacity - sizes[0]),
    ]
    return min(brute_force_min_bins(sizes[1:], state, capacity) for state in states)


def test_small_pools_are_usually_optimal_and_use_at_most_one_extra_bin():
    extra_bins = []
    for seed in range(100):
        sizes = random.Random(seed).choices(range(4, 12), k=8)
        island = Island(sizes, 20, "")
        extra_bins.append(
            len(island.evolve(island.founders(3), 20, 3)[0])
            - brute_force_min_bins(sizes, (), 20)
        )
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 5


def test_sample_corpus(spark, small_dir, tokenizer_file):
    packed = queries.packed_pieces(spark, small_dir).toArrow()
    rows = sorted_rows(load(small_dir, "documents"), "doc_id", "text")
    assert sorted_rows(packed, *CHUNK_COLUMNS) == reference_chunks(
        rows, tokenizer_file, 1_024
    )
    assert (
        count_sequences(packed, 1_024)
        < 1.005 * sum(packed["length"].to_pylist()) / 1_024
    )


def test_assembles_sequences_from_edge_case_rows_in_multiple_pools(
    spark, tokenizer_file
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, " a" * n) for n in range(60, 130)),
        *[(0, "copy")] * 90,
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    chunks = with_conflicting_columns(
        packing.split_into_pieces(docs, tokenizer_file, max_tokens=64)
    )
    packed = packing.pack_pieces(
        chunks, max_tokens=64, search=packing.SearchConfig(pool_size=50)
    )
    assert_same_rows(
        sorted_rows(packed, *CHUNK_COLUMNS), reference_chunks(rows, tokenizer_file, 64)
    )
    sequences = dict(
        sorted_rows(packing.assemble_sequences(packed), "sequence_id", "ids")
    )
    assert count_sequences(packed, 64) == len(sequences)
    for sequence_id, offset, ids in sorted_rows(packed, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][offset : offset + len(ids)] == ids


@pytest.mark.parametrize("length", [None, 0, 1_025])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(make_df(spark, "length int", [(5,), (length,)]))


def test_empty_table(spark, tokenizer_file):
    chunks = packing.split_into_pieces(make_docs_df(spark, []), tokenizer_file)
    assert sorted_rows(packing.pack_pieces(chunks)) == []
