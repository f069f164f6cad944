"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, regardless of their names.

The first stage drops null and empty texts, and the second drops duplicate rows. If later stages
receive such rows, they pass them through unchanged, and packing encodes a null or empty text as a
single end token. Nulls in other columns have no effect, and ``lang`` may be null or absent.
Near-duplicate removal keeps the lowest id, and chunks of equal length are packed in arbitrary
order. Texts are never truncated, and an empty input produces an empty output.

Usage: ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import decontamination, language, packing, personal_data, simhash
from tagloom.llm.queries import default_tokenizer_file, read_corpus_table
from tagloom.session import build_session
from tagloom.sources import stored
from tagloom.sources.storage import clear_scratch, exists, materialize


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after a stage has modified the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match no known language.

    Profiles are loaded from ``language_profiles.parquet`` if it exists, else fitted on the corpus.
    """
    profiles_path = f"{sf_dir}/language_profiles.parquet"
    if exists(spark, profiles_path):
        return language.keep_known_languages(
            docs, language.LanguageProfiles.load(spark, profiles_path)
        )
    return language.keep_known_languages(docs, language.fit_corpus_profiles(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark, and drop mostly contaminated documents."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _refresh_n_chars(decontamination.remove_contamination(docs, benchmark))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags."""
    return _refresh_n_chars(personal_data.redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a training sequence."""
    return packing.pack_pieces(
        packing.split_into_pieces(docs, default_tokenizer_file())
    )


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(input_dir: str, output_dir: str) -> None:
    """Run the pipeline on a corpus and publish the assembled ``sequences`` table."""
    with build_session() as spark:
        try:
            sequences = packing.assemble_sequences(run(spark, input_dir))
            stored.publish(sequences, f"{output_dir}/sequences")
        finally:
            clear_scratch(spark)


if __name__ == "__main__":
    main(*sys.argv[1:])
