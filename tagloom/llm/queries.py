"""Corpus reports. Each applies one operator to full tables, usually read from ``input_dir``.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, toxic).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import (
    decontamination,
    language,
    language_model,
    length_buckets,
    main_text,
    merkle,
    packing,
    periodic_runs,
    personal_data,
    simhash,
    toxicity,
    warc,
)
from tagloom.sources import storage

TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_corpus_table(spark, input_dir, "documents")
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, input_dir, "documents").select("doc_id", "text"),
        read_corpus_table(spark, input_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans. Per-kind counts and the digest exclude obfuscated spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return personal_data.find_personal_data(docs).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the records."""
    chunks = warc.chunk_pages(read_corpus_table(spark, input_dir, "pages"))
    archives = warc.write_archives(
        chunks, storage.resolve_output_dir(spark, output_dir)
    )
    return warc.resolve_revisits(warc.read_archives(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = main_text.extract_main_text(read_corpus_table(spark, input_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a toxicity classifier on 75% of the documents and score all of them."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, input_dir, "labels")
    held_out = _in_fold(2, 4)
    model = toxicity.fit_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit language profiles on 75% of the documents and predict every document's language."""
    docs = read_corpus_table(spark, input_dir, "documents")
    held_out = _in_fold(2, 4)
    profiles = language.fit_profiles(docs.filter(~held_out))
    predictions = language.identify_language(docs.select("doc_id", "text"), profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = read_corpus_table(spark, input_dir, "documents")
    pieces = packing.split_into_pieces(
        docs, tokenizer_file or default_tokenizer_file(), with_ids=False
    )
    return packing.pack_pieces(pieces)


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and score all of them."""
    docs = read_corpus_table(spark, input_dir, "documents")
    held_out = _in_fold(0, 10)
    model, scores = language_model.fit_and_score(docs, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def manifest_report(recorded: DataFrame, received: DataFrame) -> DataFrame:
    """Build a manifest from ``recorded`` and verify each row of ``received`` against it."""
    results = merkle.verify_documents(received, merkle.build_manifest(recorded))
    siblings = F.transform("proof", lambda step: F.concat_ws("", step.left, step.right))
    digest = F.sha2(F.array_join(siblings, ""), 256)
    return results.withColumn("proof", digest).withColumnRenamed(
        "proof", "proof_sha256"
    )


def bucketed_sequences(
    spark: SparkSession, input_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Split each document into pieces with power-of-two lengths, one piece per sequence."""
    docs = read_corpus_table(spark, input_dir, "documents")
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    pieces = length_buckets.decompose(docs, tokenizer_file, with_ids=False)
    offset = F.lit(0).cast("long").alias("offset")
    return pieces.select(*pieces.drop("place").columns, offset, "place")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most-repeated run (first on ties) and digests."""

    def pick_most_repeated(best: Column, run: Column) -> Column:
        keep_best = best.length * run.period >= run.length * best.period
        return F.when(keep_best, best).otherwise(run)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        )

    docs_with_runs = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    return docs_with_runs.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), pick_most_repeated)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
