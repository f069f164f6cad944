import struct
import zlib
from itertools import groupby

import pytest
from tokenizers import Tokenizer

from tagloom.llm import queries
from tagloom.llm.length_buckets import assemble_batches, decompose
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import load, plan_of, sorted_rows, plan_nodes_with_column

CHUNK_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")


def reference_chunks(rows, max_tokens: int = 1_024) -> list[tuple]:
    """Greedily split each document into power-of-two chunks of at most `max_tokens` tokens."""
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        while start < len(ids):
            length = min(max_tokens, 2 ** ((len(ids) - start).bit_length() - 1))
            chunk_ids = ids[start : start + length]
            checksum = zlib.crc32(struct.pack(f"<{length}I", *chunk_ids))
            chunks.append((doc_id, start, length, checksum, len(ids), chunk_ids))
            start += length
    return sorted(chunks, key=lambda chunk: (chunk[0] is not None, chunk))


def assert_contiguous_positions(sequences) -> None:
    assert len(set(sequences["sequence_id"].to_pylist())) == sequences.num_rows
    for _, bucket in groupby(
        sorted_rows(sequences, "length", "place"), lambda row: row[0]
    ):
        positions = [position for _, position in bucket]
        assert positions == list(range(len(positions)))


def test_sample_corpus(spark, small_dir):
    result = queries.bucketed_sequences(spark, small_dir).toArrow()
    expected = reference_chunks(
        sorted_rows(load(small_dir, "documents"), "doc_id", "text")
    )
    assert sorted_rows(result, *CHUNK_COLUMNS, "offset") == [
        (*chunk[:-1], 0) for chunk in expected
    ]
    assert_contiguous_positions(result)


@pytest.mark.parametrize("max_tokens", [4, 1_024])
def test_edge_case_rows(spark, max_tokens):
    rows = (
        EDGE_CASE_ROWS if max_tokens > 4 else [*EDGE_CASE_ROWS[:6], *EDGE_CASE_ROWS[7:]]
    )
    docs = with_conflicting_columns(make_docs_df(spark, rows)).repartition(3)
    result = decompose(
        docs, queries.default_tokenizer_file(), max_tokens=max_tokens
    ).toArrow()
    assert sorted_rows(result, *CHUNK_COLUMNS, "ids") == reference_chunks(
        rows, max_tokens
    )
    assert_contiguous_positions(result)


def test_batches_have_fixed_token_count_per_length_bucket(spark):
    docs = make_docs_df(spark, [(n, random_text(n, n)) for n in range(120)])
    sequences = decompose(docs, queries.default_tokenizer_file(), max_tokens=64)
    assert "Exchange" not in plan_nodes_with_column("ids", sequences)
    assert (
        "(length#"
        in plan_of(sequences.filter("length = 8")).split("PartitionFilters")[1]
    )
    batches = sorted_rows(assemble_batches(sequences, 32))
    assert sorted((seq,) for *_, ids in batches for seq in ids) == sorted_rows(
        sequences, "ids"
    )
    for length, bucket in groupby(batches, lambda batch: batch[0]):
        *full_sizes, last_size = [sum(map(len, ids)) for *_, ids in bucket]
        assert set(full_sizes) == {max(length, 32)} and last_size <= full_sizes[0]


def test_empty_tables_and_invalid_max_tokens(spark):
    empty_df = make_docs_df(spark, [])
    tokenizer_file = queries.default_tokenizer_file()
    assert (
        sorted_rows(assemble_batches(decompose(empty_df, tokenizer_file), 4_096)) == []
    )
    with pytest.raises(ValueError, match="power of two"):
        decompose(empty_df, tokenizer_file, max_tokens=1_000)
