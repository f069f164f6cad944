"""Key phrase extraction, keyword ranking and sentiment analysis for documents."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import status
from tagloom.functions.scores import NEGATIVE, POSITIVE
from tagloom.functions.text import WORD_CHARACTERS, language_or_default
from tagloom.functions.times import HOLDOUT_START
from tagloom.operators import phrases, sentiment
from tagloom.operators.phrases import PHRASES_PER_DOC
from tagloom.operators.ranking import top_n
from tagloom.sources import stored
from tagloom.sources.storage import resolve_output_dir
from tagloom.sources.tables import read_table
from tagloom.tasks import deduplicate_by_key, repartition_small_input

_SKETCH_SHARES = 16


def _select_text_columns(raw_posts: DataFrame, *columns: Column | str) -> DataFrame:
    return raw_posts.select(
        "doc_id", language_or_default("language").alias("language"), "text", *columns
    )


def _deduplicate_posts(raw_posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate posts by ``doc_id``, keeping the ID, language, text and given columns."""
    return deduplicate_by_key(_select_text_columns(raw_posts, *columns), "doc_id")


def _read_posts(
    spark: SparkSession, input_dir: str, *columns: Column | str
) -> DataFrame:
    return _deduplicate_posts(read_table(spark, input_dir, "text_docs"), *columns)


def key_phrases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n: int = PHRASES_PER_DOC,
) -> DataFrame:
    """Extract each post's top ``n`` key phrases and publish them as ``key_phrases``."""
    lexicon = read_table(spark, input_dir, "lexicon")
    top_phrases = phrases.extract_key_phrases(_read_posts(spark, input_dir), lexicon, n)
    return stored.publish(
        top_phrases.drop("language"),
        f"{resolve_output_dir(spark, output_dir)}/key_phrases",
    )


def sentiment_score(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and label each post using the lexicon and publish the result as ``sentiment``."""
    lexicon = read_table(spark, input_dir, "lexicon")
    raw_posts = repartition_small_input(
        _select_text_columns(read_table(spark, input_dir, "text_docs"))
    )
    # Deduplicate after scoring to shuffle scores rather than full text.
    scores = (
        sentiment.with_sentiment(raw_posts, lexicon).drop("language", "text").distinct()
    )
    return stored.publish(scores, f"{resolve_output_dir(spark, output_dir)}/sentiment")


def _enrich_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    ranked_phrases = F.sort_array(
        F.collect_list(F.struct("rank", "phrase"))
    ).phrase.alias("phrases")
    phrase_lists = (
        phrases.extract_key_phrases(posts, lexicon)
        .groupBy("doc_id")
        .agg(ranked_phrases)
    )
    supported_languages = lexicon.select(
        "language", F.lit(True).alias("is_supported")
    ).distinct()
    has_text = F.isnotnull("text")
    post_status = (
        F.when(~has_text, status.INVALID_INPUT)
        .when(
            F.col("is_supported") & F.col("text").rlike(f"[{WORD_CHARACTERS}]"),
            status.OK,
        )
        .otherwise(status.UNRECOGNIZED)
    )
    return (
        sentiment.with_sentiment(posts, lexicon)
        .join(supported_languages, "language", "left")
        .withColumns({"status": post_status, "no_phrases": F.when(has_text, F.array())})
        .join(phrase_lists, "doc_id", "left")
        .withColumn("phrases", F.coalesce("phrases", "no_phrases"))
        .select("doc_id", "language", "status", "phrases", "score", "sentiment")
    )


def enrich_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    backfill_before: datetime | None = HOLDOUT_START,
) -> DataFrame:
    """Enrich new posts with key phrases and sentiment and append them to ``enriched_documents``.

    Posts received before ``backfill_before`` are loaded first, as a separate batch.
    """
    output_path = f"{resolve_output_dir(spark, output_dir)}/enriched_documents"
    posts = read_table(spark, input_dir, "text_docs")
    lexicon = read_table(spark, input_dir, "lexicon")

    def load_batch(batch: DataFrame) -> DataFrame:
        new_posts = stored.filter_new_rows(
            _deduplicate_posts(batch), output_path, ["doc_id"]
        )
        return stored.append(_enrich_posts(new_posts, lexicon), output_path)

    if backfill_before is not None:
        load_batch(posts.filter(F.col("received_at") < backfill_before))
    return load_batch(posts)


def brand_phrase_sentiment(
    spark: SparkSession, input_dir: str, *, n: int = 10
) -> DataFrame:
    """Return each brand's top ``n`` key phrases by post count, with aggregated post sentiment."""
    lexicon = read_table(spark, input_dir, "lexicon")
    posts = _read_posts(spark, input_dir, "brand").fillna({"brand": ""})
    scored = sentiment.with_sentiment(posts, lexicon).withColumnRenamed(
        "score", "post_score"
    )
    phrase_stats = (
        phrases.extract_key_phrases(scored.drop("n_hits"), lexicon)
        .groupBy("brand", "phrase")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.col("sentiment") == POSITIVE).alias("n_positive"),
            F.avg("post_score").alias("mean_score"),
        )
    )
    return top_n(phrase_stats, ["brand"], [F.desc("n_docs"), "phrase"], n).select(
        "brand", "rank", "phrase", "n_docs", "n_positive", "mean_score"
    )


def approx_frequent_phrases(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Estimate which key phrases occur in at least ``min_share`` of a language's posts.

    Tasks shuffle frequent-item sketches instead of every distinct phrase. The sketches are sized
    to bound the error at a quarter of ``min_share``, and the threshold is lowered by that margin.
    """
    posts = _read_posts(spark, input_dir)
    top_k = round(2 * PHRASES_PER_DOC / min_share)
    max_items_tracked = 8 * top_k
    frequent_phrases = (
        phrases.extract_key_phrases(posts, read_table(spark, input_dir, "lexicon"))
        # Shard by phrase hash so no single task has to merge all sketches for a language.
        .groupBy("language", F.pmod(F.xxhash64("phrase"), F.lit(_SKETCH_SHARES)))
        .agg(F.expr(f"approx_top_k(phrase, {top_k}, {max_items_tracked})").alias("top"))
        .select("language", F.inline("top").alias("phrase", "estimate"))
    )
    doc_counts = posts.groupBy("language").agg(F.count("*").alias("n_docs"))
    return (
        frequent_phrases.join(doc_counts, "language")
        .filter(F.col("estimate") >= 0.75 * min_share * F.col("n_docs"))
        .select("language", "phrase", "n_docs", "estimate")
    )


def rank_keywords(spark: SparkSession, input_dir: str, *, n: int = 10) -> DataFrame:
    """Extract the top ``n`` keywords of each long document by centrality in its word graph."""
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", language_or_default("lang").alias("language"), "text"
    )
    return phrases.extract_keywords(
        repartition_small_input(docs), read_table(spark, input_dir, "lexicon"), n
    )


def train_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train a sentiment model on rated posts earlier than ``before`` and score all posts.

    The model is published as ``sentiment_model``, and scoring uses the published copy.
    """
    is_rated = F.isnotnull("text") & F.col("rating").isin(POSITIVE, NEGATIVE)
    is_training = is_rated & (F.col("posted_at") < before)
    raw_posts = read_table(spark, input_dir, "text_docs")
    model = stored.publish(
        sentiment.train_sentiment_model(
            _deduplicate_posts(raw_posts.filter(is_training), "rating")
        ),
        f"{resolve_output_dir(spark, output_dir)}/sentiment_model",
    )
    posts = _deduplicate_posts(
        raw_posts, is_training.eqNullSafe(True).alias("is_training")
    )
    return sentiment.with_predicted_sentiment(posts, model)
