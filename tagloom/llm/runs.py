"""Count and look up the token n-grams of a corpus, one n-gram length at a time.

Texts are stored in blocks, one block per row. Each row has a ``block`` ID and per-text
``n_tokens``, ``score`` and ``is_training`` arrays. For each token, ``nodes`` holds the node ID of
the longest known n-gram ending at that position. Initially this is the token's own ID, or -1.

Two adjacent n-grams of equal length form an (n+1)-gram: the left one is its context and the right
one its parent. Longer n-grams get higher IDs, so the nodes of the current length are those with an
ID of at least ``min_node_id``.
"""

from collections.abc import Callable
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm import batches
from tagloom.llm.routing import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    Inbox,
    Outbox,
    Routes,
    pack,
    unpack,
)
from tagloom.tasks import Batches, map_batches


def text_start_offsets(n_tokens: np.ndarray) -> np.ndarray:
    """Return each text's offset in the node array, with one slot before its first token."""
    return np.cumsum(n_tokens + 1) - n_tokens - 1


def update_blocks(
    blocks: DataFrame, news: DataFrame, changes: Callable[[pa.Table, pa.Table], dict]
) -> DataFrame:
    """Update each block with the columns ``changes`` computes from it and its rows in ``news``."""

    def update_block(block: pa.Table, updates: pa.Table) -> pa.Table:
        for name, value in changes(block, updates).items():
            index = block.schema.get_field_index(name)
            block = block.set_column(
                index, name, pa.array([value], block.schema.types[index])
            )
        return block

    news = news.withColumnRenamed("sender", "block").groupBy("block")
    return (
        blocks.groupBy("block").cogroup(news).applyInArrow(update_block, blocks.schema)
    )


def _factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each pair, and the index of one occurrence of each code."""
    # Re-encode each side in turn until a pair fits in a single int64.
    while (int(left.max()) + 1) * (int(right.max()) + 1) >= 2**63:
        left, right = right, batches.factorize(left)[0]
    codes, uniques = batches.factorize(left * (right.max() + 1) + right)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _unpack_block(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return unpack(block["nodes"][0]), text_start_offsets(
        block["n_tokens"][0].values.to_numpy()
    )


def _next_ngram_candidates(
    nodes: np.ndarray, starts: np.ndarray, min_node_id: int
) -> tuple[np.ndarray, Outbox]:
    """Return the end positions of candidate (n+1)-grams and their (context, parent) pairs."""
    is_end = np.append(False, (nodes[:-1] >= min_node_id) & (nodes[1:] >= min_node_id))
    is_end[starts] = False
    ends = np.flatnonzero(is_end)
    return ends, Outbox(nodes[ends - 1], nodes[ends])


def _factorize_nodes(nodes: np.ndarray) -> tuple[np.ndarray, Outbox]:
    """Return an integer code for each node, and an outbox of the distinct nodes paired with 0."""
    codes, uniques = batches.factorize(nodes)
    return codes, Outbox(uniques.to_numpy(), np.zeros(len(uniques), np.int64))


def _questions(blocks: DataFrame, min_node_id: int | None, routes: Routes) -> DataFrame:
    """Build requests for candidate (n+1)-grams, or for the nodes if ``min_node_id`` is None."""

    def build_requests(block_batches: Batches) -> Batches:
        for block in (
            batch.slice(i, 1) for batch in block_batches for i in range(len(batch))
        ):
            (nodes, starts), counts = _unpack_block(block), None
            if min_node_id is None:
                _, outbox = _factorize_nodes(nodes)
            else:
                ends, outbox = _next_ngram_candidates(nodes, starts, min_node_id)
                is_training = block["is_training"][0].values.to_numpy(
                    zero_copy_only=False
                )
                counts = np.repeat(is_training, np.diff(starts, append=len(nodes)))[
                    ends
                ]
            sender = block["block"][0].as_py()
            yield from outbox.questions(sender, counts, routes.fan_out).to_batches()

    return map_batches(
        blocks.select("block", "n_tokens", "is_training", "nodes"),
        build_requests,
        REQUEST_SCHEMA,
    )


def _look_up(
    requests: DataFrame, lookup_df: DataFrame, routes: Routes, scratch: ExitStack
):
    """Resolve requests against a (left, right, value) lookup table. Unmatched pairs get 0."""

    def look_up_bucket(bucket_requests: pa.Table, entries: pa.Table) -> pa.Table:
        if not bucket_requests.num_rows:
            return pa.table({})
        inbox = Inbox(bucket_requests)
        codes, unique_indices = _factorize_pairs(
            np.append(inbox.lefts, entries["left"].to_numpy()),
            np.append(inbox.rights, entries["right"].to_numpy()),
        )
        values = np.zeros(len(unique_indices), np.int64)
        values[codes[len(inbox.lefts) :]] = entries["value"].to_numpy().view(np.int64)
        return inbox.answers(values[codes[: len(inbox.lefts)]])

    def handle_requests(routed_requests: DataFrame) -> DataFrame:
        cogrouped = (
            routed_requests.drop("n")
            .groupBy("bucket")
            .cogroup(lookup_df.groupBy("bucket"))
        )
        return cogrouped.applyInArrow(look_up_bucket, RESPONSE_SCHEMA)

    lookup_df = lookup_df.toDF("left", "right", "value")
    lookup_df = lookup_df.withColumn(
        "bucket", routes.bucket_of(F.col("left"), F.col("right"))
    )
    return routes.exchange(requests, handle_requests, scratch)


def _extend_ngrams(
    blocks: DataFrame, responses: DataFrame, min_node_id: int
) -> DataFrame:
    def update_nodes(block: pa.Table, block_responses: pa.Table) -> dict:
        nodes, starts = _unpack_block(block)
        ends, outbox = _next_ngram_candidates(nodes, starts, min_node_id)
        nodes[ends] = np.maximum(nodes[ends], outbox.read(block_responses))
        return {"nodes": pack(nodes)}

    return update_blocks(blocks, responses, update_nodes)


def count_next_ngrams(
    blocks: DataFrame,
    min_node_id: int,
    first: int,
    min_count: int,
    routes: Routes,
    scratch: ExitStack,
) -> tuple[DataFrame, DataFrame]:
    """Return the (n+1)-grams with at least ``min_count`` training occurrences, and updated blocks.

    Each has a ``node`` ID (assigned from ``first`` up), a ``context``, ``parent`` and count ``n``.
    """

    def count_bucket(bucket_requests: pa.Table) -> pa.Table:
        inbox = Inbox(bucket_requests)
        bucket = bucket_requests["bucket"][0].as_py()
        codes, unique_indices = _factorize_pairs(inbox.lefts, inbox.rights)
        totals = np.bincount(codes, inbox.counts())
        frequent = np.flatnonzero(totals >= min_count)
        nodes = np.full(len(unique_indices), -1)
        nodes[frequent] = first + np.arange(len(frequent)) * routes.n_buckets + bucket
        ngrams = {
            "node": nodes[frequent],
            "context": inbox.lefts[unique_indices[frequent]],
            "parent": inbox.rights[unique_indices[frequent]],
            "n": totals[frequent].astype(np.int64),
        }
        tables = inbox.answers(nodes[codes]), pa.table(ngrams)
        return pa.concat_tables(tables, promote_options="default")

    def handle_requests(requests: DataFrame) -> DataFrame:
        nonlocal ngram_counts
        schema = f"{RESPONSE_SCHEMA}, node long, context long, parent long, n long"
        combined = batches.write_scratch_table(
            requests.groupBy("bucket").applyInArrow(count_bucket, schema),
            "runs",
            scratch,
        )
        ngram_counts = combined.filter("node is not null").select(
            "node", "context", "parent", "n"
        )
        return combined.filter("node is null").select("bucket", "sender", "answers")

    ngram_counts = None
    responses = routes.exchange(
        _questions(blocks, min_node_id, routes), handle_requests, scratch
    )
    return ngram_counts, _extend_ngrams(blocks, responses, min_node_id)


def look_up_next_ngrams(
    blocks: DataFrame,
    min_node_id: int,
    ngrams: DataFrame,
    routes: Routes,
    scratch: ExitStack,
) -> DataFrame:
    """Update the blocks with matching (n+1)-grams from an earlier `count_next_ngrams` result."""
    requests = _questions(blocks, min_node_id, routes)
    responses = _look_up(
        requests, ngrams.select("context", "parent", "node"), routes, scratch
    )
    return _extend_ngrams(blocks, responses, min_node_id)


def accumulate_node_weights(
    blocks: DataFrame, weights: DataFrame, routes: Routes, scratch: ExitStack
):
    """Add the ``weight`` of each token's ``node``, if any, to the score of its text."""

    def update_scores(block: pa.Table, block_responses: pa.Table) -> dict:
        nodes, starts = _unpack_block(block)
        codes, outbox = _factorize_nodes(nodes)
        token_weights = outbox.read(block_responses).view(np.float64)[codes]
        # Skip the leading boundary: its context weight is counted at the end, on the same token.
        token_weights[starts] = 0
        scores = block["score"][0].values.to_numpy() + np.add.reduceat(
            token_weights, starts
        )
        return {"nodes": None, "score": scores}

    lookup_df = weights.select("node", F.lit(0).cast("long"), "weight")
    responses = _look_up(_questions(blocks, None, routes), lookup_df, routes, scratch)
    return update_blocks(blocks, responses, update_scores)
