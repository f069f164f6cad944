"""Bigram language model and Viterbi decoding for choosing between similar-sounding words.

The model is a table with one row per observed bigram, smoothed by interpolated discounting
(Kneser and Ney, 1995). It is joined to the distinct requested bigrams, so it can be of any size
and a bigram that occurs in most sentences is looked up only once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.sources.storage import materialize, materialize_with_metrics
from tagloom.tasks import prepare_lookup_table

# Marks the start and end of a sentence. Words are never empty, so it cannot collide with one.
BOUNDARY_TOKEN = ""
DISCOUNT = 0.75

_BIGRAM_KEY = ["previous", "word"]
_PATHS_TYPE = "array<struct<best struct<cost double, text string>, total double>>"


def _bigrams(items: Column, boundary: Column) -> Column:
    """Return the (``previous``, ``word``) pairs of an array padded with ``boundary`` at both ends."""

    def make_bigram(previous: Column, word: Column) -> Column:
        return F.struct(previous.alias("previous"), word.alias("word"))

    return F.zip_with(
        F.concat(F.array(boundary), items),
        F.concat(items, F.array(boundary)),
        make_bigram,
    )


def fit(sentences: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """Compute the count ``n`` and conditional ``probability`` of each ``word`` given ``previous``.

    Sentences are arrays of ``tokens``; null and empty arrays are ignored. The probability of an
    unseen bigram is the ``backoff`` weight of its first word times the ``base`` of its second.
    ``base`` is the continuation probability: it grows with the number of distinct preceding words
    and reserves one pseudo-count for out-of-vocabulary words.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1")
    bigram_counts = materialize(
        sentences.filter(F.size("tokens") > 0)
        .select(F.inline(_bigrams(F.col("tokens"), F.lit(BOUNDARY_TOKEN))))
        .groupBy(*_BIGRAM_KEY)
        .agg(F.count("*").alias("n")),
        "word-pairs",
    )
    context_stats = bigram_counts.groupBy("previous").agg(
        F.sum("n").alias("n_after"),
        (discount * F.count("*") / F.sum("n")).alias("backoff"),
    )
    continuations = bigram_counts.groupBy("word").agg(
        (F.count("*") + 1).alias("shares")
    )
    continuations, n_continuations = materialize_with_metrics(
        continuations, "word-shares", F.sum("shares")
    )
    discounted_prob = (F.col("n") - discount) / F.col("n_after")
    return (
        bigram_counts.join(prepare_lookup_table(context_stats), "previous")
        .join(continuations, "word")
        .withColumn("base", F.col("shares") / ((n_continuations or 0) + 1))
        .withColumn("probability", discounted_prob + F.col("backoff") * F.col("base"))
        .select(*_BIGRAM_KEY, "n", "probability", "backoff", "base")
    )


def with_bigram_probability(bigrams: DataFrame, model: DataFrame) -> DataFrame:
    """Add the smoothed ``probability`` of each ``word`` given ``previous``. It is never zero."""
    n_bigrams, n_words = model.agg(F.count("*"), F.count_distinct("word")).first()
    base = F.coalesce("base", F.lit(1 / (n_bigrams + n_words + 1)))
    unseen_prob = F.coalesce("backoff", F.lit(1.0)) * base
    probabilities = (
        materialize(bigrams.select(*_BIGRAM_KEY).distinct(), "asked-pairs")
        .join(model.select(*_BIGRAM_KEY, "probability"), _BIGRAM_KEY, "left")
        .join(
            prepare_lookup_table(model.select("previous", "backoff").distinct()),
            "previous",
            "left",
        )
        .join(
            prepare_lookup_table(model.select("word", "base").distinct()),
            "word",
            "left",
        )
        .select(
            *_BIGRAM_KEY, F.coalesce("probability", unseen_prob).alias("probability")
        )
    )
    return bigrams.join(materialize(probabilities, "pair-probabilities"), _BIGRAM_KEY)


def _collect_ordered(order_col: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value.alias("value"))))[
        "value"
    ]


def _build_lattices(df: DataFrame, model: DataFrame) -> DataFrame:
    """Build a lattice per ``_row``: for each slot and word, the ``costs`` from each previous word."""
    boundary = F.array(
        F.struct(F.lit(BOUNDARY_TOKEN).alias("word"), F.lit(0.0).alias("cost"))
    )
    transitions = (
        df.filter(F.size("choices") > 0)
        .select(
            "_row",
            F.posexplode(_bigrams(F.col("choices"), boundary)).alias("slot", "pair"),
        )
        .withColumn("previous", F.explode("pair.previous.word"))
        .select("_row", "slot", "previous", F.inline("pair.word"))
    )
    return (
        with_bigram_probability(transitions, model)
        .repartition("_row")
        .groupBy("_row", "slot", "word")
        .agg(
            _collect_ordered("previous", F.col("cost") - F.log("probability")).alias(
                "costs"
            )
        )
        .groupBy("_row", "slot")
        .agg(_collect_ordered("word", F.struct("word", "costs")).alias("words"))
        .groupBy("_row")
        .agg(_collect_ordered("slot", F.col("words")).alias("lattice"))
    )


def _log_add_costs(cost: Column, other: Column) -> Column:
    """Add two probabilities expressed as costs (negative log probabilities) using log-sum-exp."""
    return F.least(cost, other) - F.log1p(F.exp(-F.abs(cost - other)))


def _advance(paths: Column, slot: Column) -> Column:
    """Return the ``best`` (Viterbi) path and ``total`` (forward) cost for each word in a slot."""

    def score_choice(choice: Column) -> Column:
        def extend_path(path: Column, cost: Column) -> Column:
            text = F.concat_ws(" ", path.best.text, choice.word)
            return F.struct((path.best.cost + cost).alias("cost"), text.alias("text"))

        best = F.array_min(F.zip_with(paths, choice.costs, extend_path))
        totals = F.zip_with(paths, choice.costs, lambda path, cost: path.total + cost)
        total = F.aggregate(totals, F.lit(math.inf), _log_add_costs)
        return F.struct(best.alias("best"), total.alias("total"))

    return F.transform(slot, score_choice)


def with_best_sentence(df: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``choices`` with the most likely ``sentence`` and its posterior as ``confidence``.

    For each slot of a sentence, ``choices`` lists one or more distinct ``word``s with their
    ``cost``, a negative log-likelihood. Decoding is exact (Viterbi, 1967), and ties are broken
    alphabetically. Rows with no slots get nulls.
    """
    df = materialize(df.withColumn("_row", F.monotonically_increasing_id()), "choices")
    initial_paths = F.array(F.struct(F.struct(F.lit(0.0), F.lit("")), F.lit(0.0))).cast(
        _PATHS_TYPE
    )

    def finalize(paths: Column) -> Column:
        end_state = paths[0]
        confidence = F.exp(end_state.total - end_state.best.cost)
        return F.struct(
            F.trim(end_state.best.text).alias("sentence"),
            confidence.alias("confidence"),
        )

    decoded = F.aggregate("lattice", initial_paths, _advance, finalize).alias("_chosen")
    sentences = _build_lattices(df, model).select("_row", decoded)
    base_df = df.drop("choices")
    return base_df.join(sentences, "_row", "left").select(
        *base_df.drop("_row").columns, "_chosen.*"
    )
