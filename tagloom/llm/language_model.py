"""Text scoring with a word-level probabilistic suffix tree fitted on a corpus.

The root of the tree holds the full vocabulary, and the levels below hold all n-grams that occur at
least ``min_count`` times. Both grow with the corpus, so they stay distributed. Only frequent words
are broadcast; rare words and all n-grams are looked up in their tables.
"""

from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm import batches, runs
from tagloom.llm.batches import COUNT_SLICE_BYTES
from tagloom.llm.routing import pack, unpack
from tagloom.llm.suffix_tree import BOUNDARY, BlockStore, SuffixTree, build_suffix_tree
from tagloom.sources.bucketed import MAX_BUCKETS
from tagloom.tasks import get_parallelism

MAX_CONTEXT = 4
MIN_COUNT = 4
SMOOTHING = 0.1

# Words never contain whitespace, so a space is safe to use as the end-of-text token.
_END_TOKEN = " "
# Words with at least this relative frequency (so at most two million) are encoded by broadcast
# lookup. The rest are encoded by a join, which gives the same results.
_COMMON_SHARE = 5e-7
_WORDS_PER_TASK = 500_000
_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class Vocabulary:
    """An Arrow table of ``common`` tokens and a DataFrame of ``rare`` tokens.

    Both contain the ``token`` and its count ``n``. A common token's id is its row index. A rare
    token's id is its ``node``, which is -1 if the token is too rare to be part of any n-gram.
    """

    n_tokens: int
    n_distinct: int
    common: pa.Table
    rare: DataFrame


@dataclass(frozen=True)
class LanguageModel:
    """A corpus vocabulary and the suffix tree of contexts in which its tokens occur."""

    vocabulary: Vocabulary
    tree: SuffixTree

    @property
    def n_tokens(self) -> int:
        return self.vocabulary.n_tokens


def _unigram_probabilities(counts: np.ndarray | Column, n_tokens: int, n_distinct: int):
    return (counts + SMOOTHING) / (n_tokens + SMOOTHING * (n_distinct + 1))


def _vocabulary(texts: DataFrame, min_count: int) -> Vocabulary:
    def count_tokens(batch: pa.Array):
        tokens, counts = batches.split_words(batch).values.value_counts().flatten()
        return pa.concat_arrays([tokens, pa.array([_END_TOKEN])]), np.append(
            counts, len(batch)
        )

    counts = batches.map_slices(
        texts, count_tokens, "token string, n long", slice_bytes=COUNT_SLICE_BYTES
    )
    counts = counts.groupBy("token").agg(F.sum("n").alias("n"))
    counts = batches.write_scratch_table(
        counts.withColumn("row", F.monotonically_increasing_id()), "vocabulary"
    )
    partition_id = F.shiftright("row", 33)
    row_index = F.col("row") % 2**33
    n_tokens, n_distinct, n_texts, max_partition_id = counts.agg(
        F.sum("n"),
        F.count("*"),
        F.sum(F.when(F.col("token") == _END_TOKEN, F.col("n"))),
        F.max(partition_id),
    ).first()
    n_tokens = n_tokens or 0
    words = counts.filter(F.col("token") != _END_TOKEN)
    is_common = F.col("n") >= max(min_count, _COMMON_SHARE * n_tokens)
    table = (
        words.filter(is_common)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    common = {
        "token": pa.concat_arrays([pa.array([_END_TOKEN]), *table["token"].chunks]),
        "n": np.append(n_texts or 0, table["n"].to_numpy()),
    }
    # Interleave rows across partitions to keep the ids small, so they pack efficiently.
    node = len(table) + 1 + row_index * ((max_partition_id or 0) + 1) + partition_id
    node = F.when(F.col("n") >= min_count, node).otherwise(-1)
    rare = words.filter(~is_common).select("token", "n", node.alias("node"))
    return Vocabulary(n_tokens, n_distinct, pa.table(common), rare)


def _build_unigram_table(vocabulary: Vocabulary) -> DataFrame:
    common = pa.table(
        {"node": np.arange(len(vocabulary.common)), "n": vocabulary.common["n"]}
    )
    rare = vocabulary.rare.filter("node >= 0").select("node", "n")
    probability = _unigram_probabilities(
        F.col("n"), vocabulary.n_tokens, vocabulary.n_distinct
    )
    tokens = rare.unionByName(rare.sparkSession.createDataFrame(common))
    return tokens.withColumn("probability", probability)


def _encode_into_blocks(
    blocks: BlockStore, docs: DataFrame, vocabulary: Vocabulary
) -> None:
    """Encode the texts as token ids and store them in ``blocks`` with their unigram scores."""
    common_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.common)
    corpus_stats = vocabulary.n_tokens, vocabulary.n_distinct

    def encode_common_tokens(doc_ids: pa.Array, texts: pa.Array, is_training: pa.Array):
        words = batches.split_words(texts)
        token_ids = batches.lookup_indices(
            words.values, common_bc.value["token"].combine_chunks()
        )
        unmatched = np.flatnonzero(token_ids < 0)
        local_ids, uncommon = batches.factorize(words.values.take(unmatched))
        token_ids[unmatched] = len(common_bc.value) + local_ids
        tokens = np.full(len(token_ids) + 2 * len(texts), BOUNDARY)
        tokens[np.arange(len(token_ids)) + 2 * words.owners + 1] = token_ids
        list_columns = uncommon, doc_ids, is_training, pa.array(words.counts + 1)
        list_columns = (
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in list_columns
        )
        return [pack(tokens)], *list_columns, [[]], [[]], [[]]

    def encode_rare_tokens(block: pa.Table, matches: pa.Table) -> dict:
        common = common_bc.value
        tokens = unpack(block["nodes"][0])
        size = max(len(common), tokens.max() + 1)
        nodes, counts = np.full(size, -1), np.zeros(size)
        indices = np.append(
            np.arange(len(common)), len(common) + matches["place"].to_numpy()
        )
        nodes[indices] = np.append(np.arange(len(common)), matches["node"].to_numpy())
        counts[indices] = np.append(common["n"].to_numpy(), matches["n"].to_numpy())
        starts = runs.text_start_offsets(block["n_tokens"][0].values.to_numpy())

        # Each text has a start and an end boundary, but only the end counts as a token.
        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[tokens], starts) - values[BOUNDARY]

        base_scores = sum_per_text(
            np.log10(_unigram_probabilities(counts, *corpus_stats))
        )
        return {
            "nodes": pack(nodes[tokens]),
            "n_known": sum_per_text((counts > 0).astype(np.int64)),
            "base_score": base_scores,
            "score": base_scores,
        }

    schema = """nodes binary, uncommon array<string>, doc_id array<long>,
        is_training array<boolean>, n_tokens array<long>, n_known array<long>,
        base_score array<double>, score array<double>"""
    rows = batches.map_slices(
        docs, encode_common_tokens, schema, slice_bytes=COUNT_SLICE_BYTES
    )
    rows = rows.select(F.monotonically_increasing_id().alias("block"), "*")
    with ExitStack() as scratch:
        # Materialize the blocks so their generated ids are stable.
        rows = batches.write_scratch_table(rows, "words", scratch)
        lookups = rows.selectExpr(
            "block as block", "posexplode(uncommon) as (place, token)"
        )
        # A hash join avoids sorting the words, and this partition count keeps its hash tables small.
        n_partitions = max(
            get_parallelism(docs.sparkSession), vocabulary.n_distinct // _WORDS_PER_TASK
        )
        rare = vocabulary.rare.repartition(n_partitions, "token").hint("shuffle_hash")
        matches = (
            lookups.repartition(n_partitions, "token").join(rare, "token").drop("token")
        )
        n_tasks = max(
            get_parallelism(docs.sparkSession), rows.count() // _BLOCKS_PER_TASK
        )
        blocks.n_buckets = min(n_tasks, MAX_BUCKETS)
        partitioned = rows.drop("uncommon").repartition(blocks.n_buckets, "block")
        blocks.replace(runs.update_blocks(partitioned, matches, encode_rare_tokens))
    (n_tokens,) = (
        blocks.rows.select(F.explode("n_tokens").alias("n")).agg(F.sum("n")).first()
    )
    blocks.n_tokens = n_tokens or 0


def _with_training_flag(
    docs: DataFrame, doc_id: Column, is_training: Column | bool
) -> DataFrame:
    flag = F.coalesce(F.lit(is_training), F.lit(False)).alias("is_training")
    return docs.select(doc_id.cast("long").alias("doc_id"), "text", flag)


def _fit_from_blocks(
    blocks: BlockStore, docs: DataFrame, max_context: int, min_count: int
) -> LanguageModel:
    if max_context < 1 or min_count < 1:
        raise ValueError("max_context and min_count start at 1")
    vocabulary = _vocabulary(docs.filter("is_training").select("text"), min_count)
    _encode_into_blocks(blocks, docs, vocabulary)
    with ExitStack() as scratch:
        root = batches.write_scratch_table(
            _build_unigram_table(vocabulary), "root", scratch
        )
        tree = build_suffix_tree(
            blocks, root, max_context, min_count, vocabulary.n_tokens
        )
    return LanguageModel(vocabulary, tree)


def _score_blocks(blocks: BlockStore, model: LanguageModel) -> DataFrame:
    with ExitStack() as scratch:
        scored = model.tree.score(blocks, scratch)
        columns = F.arrays_zip("doc_id", "n_tokens", "n_known", "base_score", "score")
        return batches.write_scratch_table(scored.select(F.inline(columns)), "scores")


def fit_language_model(
    docs: DataFrame, *, max_context: int = MAX_CONTEXT, min_count: int = MIN_COUNT
) -> LanguageModel:
    """Fit a model on each full ``text``, tokenized as ASCII-lowercased words plus an end token.

    A context has up to ``max_context`` tokens and may begin with the start-of-text marker. A next
    token is stored for a context if they occur together at least ``min_count`` times, regardless
    of corpus size. All counts are exact and independent of partitioning.

    Null text is treated as empty, and duplicate rows count every time. A model fitted on empty
    input has no known tokens and assigns probability 1 to the unknown token.
    """
    with BlockStore() as blocks:
        return _fit_from_blocks(
            blocks, _with_training_flag(docs, F.lit(None), True), max_context, min_count
        )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per full ``text``.

    Both scores are log10 probabilities. ``score`` uses the full tree. ``base_score`` uses only the
    unigram root, which adds `SMOOTHING` to every count and maps all unknown words to one extra token.

    Null text is treated as empty and contains only the end token. Duplicate rows and rows with a
    null id are each scored, empty input gives empty output, and other columns are ignored.
    """
    with BlockStore() as blocks:
        _encode_into_blocks(
            blocks, _with_training_flag(docs, F.col("doc_id"), False), model.vocabulary
        )
        model.tree.follow(blocks)
        return _score_blocks(blocks, model)


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    *,
    max_context: int = MAX_CONTEXT,
    min_count: int = MIN_COUNT,
) -> tuple[LanguageModel, DataFrame]:
    """Run `fit_language_model` on the training rows and `score_texts` on all rows, at half the cost.

    Non-training texts are counted with weight 0, so their n-grams are resolved during fitting.
    """
    with BlockStore() as blocks:
        flagged = _with_training_flag(docs, F.col("doc_id"), is_training)
        model = _fit_from_blocks(blocks, flagged, max_context, min_count)
        return model, _score_blocks(blocks, model)
