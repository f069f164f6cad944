"""Document sentiment analysis, using a lexicon or a model trained on ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.scores import (
    NEGATIVE,
    POSITIVE,
    POSITIVE_THRESHOLD,
    sentiment_of,
)
from tagloom.functions.text import word_bigrams, words
from tagloom.functions.vectors import let
from tagloom.operators import naive_bayes
from tagloom.operators.lexicon import flag_lexicon_terms


def with_sentiment(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``n_hits``, ``score`` and ``sentiment`` based on positive and negative lexicon matches.

    The score is the Laplace-smoothed fraction of positive matches, so a text with none of either
    polarity scores 0.5.
    """
    tokenised = docs.withColumn("tokens", words("text"))
    flagged = flag_lexicon_terms(tokenised, "doc_id", lexicon, [POSITIVE, NEGATIVE])
    with_counts = flagged.withColumns(
        {
            polarity: F.array_size(F.array_remove(f"is_{polarity}", False))
            for polarity in (POSITIVE, NEGATIVE)
        }
    )
    n_hits = F.col(POSITIVE) + F.col(NEGATIVE)
    score = (F.col(POSITIVE) + 1) / (n_hits + 2)
    return with_counts.select(
        *docs.columns,
        n_hits.alias("n_hits"),
        score.alias("score"),
        sentiment_of(score).alias("sentiment"),
    )


def _ngram_features() -> Column:
    """Return distinct unigrams and bigrams, prefixed by language. Bigrams capture negation."""
    ngrams = let(
        words(F.lower("text")),
        lambda tokens: F.array_union(tokens, word_bigrams(tokens)),
    )
    return F.transform(ngrams, lambda ngram: F.concat_ws(":", "language", ngram))


def train_sentiment_model(rated_docs: DataFrame) -> DataFrame:
    """Train a naive Bayes model that predicts a document's ``rating``."""
    return naive_bayes.fit(
        rated_docs.select(
            F.col("rating").alias("label"), _ngram_features().alias("tokens")
        )
    )


def with_predicted_sentiment(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``language`` and ``text`` with the model's predicted ``score`` and ``sentiment``."""
    featurised = docs.withColumns(
        {"tokens": _ngram_features(), "has_text": F.isnotnull("text")}
    )
    positive_score = F.get(
        F.filter("posteriors", lambda posterior: posterior.label == POSITIVE), 0
    ).score
    score = F.coalesce(
        positive_score, F.when(F.isnull("posteriors"), POSITIVE_THRESHOLD), F.lit(0.0)
    )
    return (
        naive_bayes.with_posteriors(featurised.drop("language", "text"), model)
        .withColumn("score", F.when(F.col("has_text"), score))
        .withColumn("sentiment", sentiment_of(F.col("score")))
        .drop("posteriors", "has_text")
    )
