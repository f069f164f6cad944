"""A probabilistic suffix tree over token IDs, stored as two Spark tables per depth.

Each node is an n-gram. As a context, its parent is the same n-gram without its oldest token. A
context is retained if its next-token distribution diverges from its parent's by more than the
Bayesian information criterion penalty for its extra parameters. Others back off to their parent.
"""

import functools
import math
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.batches import write_scratch_table, write_bucketed_table
from tagloom.llm.routing import Routes
from tagloom.llm.runs import (
    accumulate_node_weights,
    count_next_ngrams,
    look_up_next_ngrams,
)

# ID of the end-of-text token. It also precedes each text, as the first token's context.
BOUNDARY = 0
DISCOUNT = 0.75


class BlockStore(ExitStack):
    """Persists text blocks as ``rows``, keeping only the latest version on disk.

    Rows are bucketed by block ID into ``n_buckets``, so only incoming updates need a shuffle.
    """

    rows: DataFrame
    n_buckets: int
    n_tokens: int

    def replace(self, rows: DataFrame) -> None:
        with self.pop_all():
            self.rows = write_bucketed_table(
                rows, "blocks", "block", self.n_buckets, self
            )


@dataclass(frozen=True)
class SuffixTree:
    """Next-token distributions for variable-length contexts.

    Each context stores discounted counts for the tokens that follow it at least ``min_count``
    times. Its remaining probability mass goes to all other tokens in its parent's proportions.

    Each retained context in ``contexts`` therefore adds its ``log_escape`` to the log10 probability
    of any following token, and each n-gram in ``runs`` adds its ``gain`` to that of its last token.
    ``least_nodes`` holds the minimum node ID for unigrams, bigrams, and so on.
    """

    contexts: list[DataFrame]
    runs: list[DataFrame]
    least_nodes: list[int]
    n_tokens: int

    @property
    def n_contexts(self) -> list[int]:
        """The number of retained contexts of each length."""
        return [level.count() for level in self.contexts]

    def _routes(self, blocks: BlockStore) -> Routes:
        return Routes.for_tokens(max(blocks.n_tokens, self.n_tokens))

    def follow(self, blocks: BlockStore) -> None:
        """Update the blocks with the longest known n-gram ending at each token."""
        routes = self._routes(blocks)
        for ngrams, min_node_id in zip(self.runs, self.least_nodes):
            with ExitStack() as scratch:
                blocks.replace(
                    look_up_next_ngrams(
                        blocks.rows, min_node_id, ngrams, routes, scratch
                    )
                )

    def score(self, blocks: BlockStore, scratch: ExitStack) -> DataFrame:
        """Add the weights of each token's longest n-gram and its suffixes to the text scores."""
        levels = [self.contexts[0].selectExpr("node", "log_escape AS weight")]
        for length, ngrams in enumerate(self.runs, 1):
            weight = F.col("gain")
            if length < len(self.contexts):
                ngrams = ngrams.join(self.contexts[length], "node", "left")
                weight += F.coalesce("log_escape", F.lit(0.0))
            ngrams = ngrams.join(
                levels[-1].toDF("parent", "inherited"), "parent", "left"
            )
            weight += F.coalesce("inherited", F.lit(0.0))
            levels.append(
                write_scratch_table(
                    ngrams.select("node", weight.alias("weight")), "weights", scratch
                )
            )
        weights = functools.reduce(DataFrame.union, levels)
        return accumulate_node_weights(
            blocks.rows, weights, self._routes(blocks), scratch
        )


def _prune_contexts(
    ngrams: DataFrame, lower_order: DataFrame, n_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return the contexts retained from ``lower_order``, and ``ngrams`` with probabilities."""
    parents = lower_order.selectExpr("node as parent", "probability as inherited")
    ngrams = ngrams.join(parents, "parent")
    discounted = F.col("n") - DISCOUNT
    total = F.col("total")
    context_stats = ngrams.groupBy(F.col("context").alias("node")).agg(
        F.count("*").alias("n_listed"),
        F.sum(discounted).alias("listed"),
        F.sum("inherited").alias("inherited"),
        F.sum(discounted * F.log(discounted / F.col("inherited"))).alias("gains"),
    )
    backoff_mass = total - F.col("listed")
    escape = backoff_mass / total / (1 - F.col("inherited"))
    divergence = (
        F.col("gains") - F.col("listed") * F.log(total) + backoff_mass * F.log(escape)
    )
    contexts = write_scratch_table(
        context_stats.join(lower_order.selectExpr("node", "n as total"), "node")
        .filter(divergence > F.col("n_listed") * math.log(n_tokens or 1) / 2)
        .select("node", "total", F.log10(escape).alias("log_escape")),
        "contexts",
    )
    gain = F.log10(discounted / total / F.col("inherited")) - F.col("log_escape")
    ngrams = ngrams.join(
        contexts.withColumnRenamed("node", "context"), "context", "left"
    ).select(
        "node",
        "context",
        "parent",
        "n",
        F.coalesce(discounted / total, "inherited").alias("probability"),
        F.coalesce(gain, F.lit(0.0)).alias("gain"),
    )
    return contexts.drop("total"), write_scratch_table(ngrams, "probabilities")


def build_suffix_tree(
    blocks: BlockStore, unigrams: DataFrame, depth: int, min_count: int, n_tokens: int
) -> SuffixTree:
    """Build the tree from the training texts, updating all blocks as `SuffixTree.follow` would.

    ``unigrams`` has each token's ``node``, ``n`` and ``probability``. An n-gram is no more frequent
    than its prefix or suffix, so it is only counted if both of those met ``min_count``.
    """
    contexts = []
    levels = [unigrams]
    min_node_ids = [0]
    for _ in range(depth):
        max_node_id, n_occurrences = levels[-1].agg(F.max("node"), F.sum("n")).first()
        min_node_id = min_node_ids[-1]
        next_node_id = 1 + (max_node_id or min_node_ids[-1])
        # An (n+1)-gram can only end where a frequent n-gram does, or in a non-training text.
        routes = Routes.for_tokens((n_occurrences or 0) + blocks.n_tokens - n_tokens)
        with ExitStack() as scratch:
            ngram_counts, updated_blocks = count_next_ngrams(
                blocks.rows, min_node_id, next_node_id, min_count, routes, scratch
            )
            retained_contexts, ngrams = _prune_contexts(
                ngram_counts, levels[-1], n_tokens
            )
            blocks.replace(updated_blocks)
        contexts.append(retained_contexts)
        levels.append(ngrams)
        min_node_ids.append(next_node_id)
    return SuffixTree(contexts, levels[1:], min_node_ids, n_tokens)
