"""I-Match fingerprints, implemented with built-in DataFrame functions only.

The lexicon contains the terms that are neither common nor rare in the corpus. A signature is a hash
of a text's sorted distinct lexicon terms. Changing one term changes that signature, so additional
signatures are computed over random samples of the lexicon: 50% samples tolerate small edits, and
progressively smaller samples measure the overlap after large edits. Terms are 64-bit hashes.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.sources.storage import materialize
from tagloom.tasks import repartition_small_input

MIN_IDF = math.log(20)
MAX_IDF = math.log(10_000)
MIN_TEXTS = 2
MAX_BROADCAST_TERMS = 1_000_000

N_DRAWS = 12
SAMPLE_RATES = (1 / 2, 1 / 8, 1 / 32, 1 / 128, 1 / 512, 1 / 2048)
# Fingerprint prefix for texts that contain no lexicon terms.
NO_LEXICON_MARKER = "~"

_TERMS_PER_SLOT = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how many times ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_terms(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric token hashes, or the text's hash if it has none."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    terms = F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
    return _let(
        terms,
        lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(
            F.array(F.xxhash64(text))
        ),
    )


def fit_lexicon(
    docs: DataFrame,
    *,
    min_idf: float = MIN_IDF,
    max_idf: float = MAX_IDF,
    min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """Return each ``term`` whose ``idf``, ln(rows / rows with the term), is within the IDF range.

    The upper bound caps the lexicon size regardless of corpus size, at exp(``max_idf``) times the
    mean number of terms per text. A term must also occur in ``min_texts`` rows, which lowers that
    bound for small corpora so one-off terms have no effect. Null texts and duplicate rows count.
    """
    texts = docs.select("text")
    counts = repartition_small_input(texts).select(
        F.explode(extract_terms(texts["text"])).alias("term")
    )
    counts = counts.groupBy("term").count().filter(F.col("count") >= min_texts)
    idfs = counts.select("term", F.log(texts.count() / F.col("count")).alias("idf"))
    return materialize(idfs.filter(F.col("idf").between(min_idf, max_idf)), "lexicon")


def _compute_signatures(
    terms: Column, seed: Column, sample_rates: tuple[float, ...]
) -> Column:
    """Hash a nested random sample of the terms at each rate, returning "" for empty samples."""
    if not sample_rates:
        return F.array().cast("array<string>")

    def hash_sample(sample: Column) -> Column:
        signature = F.when(
            F.size(sample) > 0, F.hex(F.xxhash64(sample)).substr(-8, 8)
        ).otherwise("")
        return F.concat(
            F.array(signature), _compute_signatures(sample, seed, sample_rates[1:])
        )

    threshold = int(sample_rates[0] * 2**64) - 2**63
    return _let(
        F.filter(terms, lambda term: F.xxhash64(seed, term) < threshold), hash_sample
    )


def _compute_fingerprint(text: Column, lexicon_terms: Column) -> Column:
    def concat_signatures(terms: Column) -> Column:
        seeds = F.lit(list(range(N_DRAWS)))
        signatures = F.flatten(
            F.transform(
                seeds, lambda seed: _compute_signatures(terms, seed, SAMPLE_RATES)
            )
        )
        return F.when(
            F.size(terms) > 0, F.concat_ws(".", F.hex(F.xxhash64(terms)), signatures)
        )

    text_hash = F.hex(F.xxhash64(F.coalesce(text, F.lit(""))))
    fallback = F.concat(
        F.lit(NO_LEXICON_MARKER), text_hash, F.lit("." * N_DRAWS * len(SAMPLE_RATES))
    )
    return F.coalesce(_let(F.sort_array(lexicon_terms), concat_signatures), fallback)


def _build_lexicon_hash_table(lexicon: DataFrame, n_slots: int) -> Column:
    """Return the lexicon as a scalar subquery: arrays of terms, indexed by term mod ``n_slots``."""
    empty_slots = lexicon.sparkSession.range(n_slots).select(
        "id", F.lit(None).cast("long").alias("term")
    )
    entries = empty_slots.union(lexicon.select(F.pmod("term", n_slots), "term"))
    slots = entries.groupBy("id").agg(F.collect_list("term").alias("terms"))
    return slots.agg(
        F.sort_array(F.collect_list(F.struct("id", "terms")))["terms"]
    ).scalar()


def _fingerprint_by_lookup(
    rows: DataFrame, lexicon: DataFrame, n_terms: int
) -> DataFrame:
    n_slots = n_terms // _TERMS_PER_SLOT + 1

    def is_in_lexicon(term: Column) -> Column:
        return F.array_contains(F.get("slots", F.pmod(term, n_slots).cast("int")), term)

    fingerprint = _compute_fingerprint(
        F.col("text"), F.filter(extract_terms(F.col("text")), is_in_lexicon)
    )
    return rows.withColumn("slots", _build_lexicon_hash_table(lexicon, n_slots)).select(
        "row", fingerprint.alias("print")
    )


def _fingerprint_by_join(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    keyed = rows.withColumn("key", F.sha2(F.coalesce("text", F.lit("")), 256))
    lexicon_terms = (
        keyed.select("key", F.explode(extract_terms(F.col("text"))).alias("term"))
        .join(lexicon, "term", "left_semi")
        .groupBy("key")
        .agg(F.collect_set("term").alias("known"))
    )
    fingerprint = _compute_fingerprint(F.col("text"), F.col("known"))
    return keyed.join(materialize(lexicon_terms, "terms"), "key", "left").select(
        "row", fingerprint.alias("print")
    )


def add_fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    *,
    max_shipped_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a column of each text's dot-separated signatures, with the full-lexicon signature first.

    A lexicon of up to ``max_shipped_terms`` terms is broadcast to avoid shuffling the documents.
    Larger lexicons use a join, which gives the same result.

    Identical texts have identical fingerprints, and null text is treated as empty. A text with no
    lexicon terms gets only `NO_LEXICON_MARKER` followed by a hash of the full text, so it matches
    only exact duplicates. Texts are not truncated. All rows are returned, including duplicates, and
    empty input gives empty output. An existing column named ``output_col`` is replaced.
    """
    rows = docs.drop(output_col).select(
        F.col(text_col).alias("text"), F.struct("*").alias("row")
    )
    n_terms = lexicon.count()
    can_broadcast = n_terms <= max_shipped_terms
    fingerprinted = (
        _fingerprint_by_lookup(rows, lexicon, n_terms)
        if can_broadcast
        else _fingerprint_by_join(rows, lexicon)
    )
    return fingerprinted.select("row.*", F.col("print").alias(output_col))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching signatures, ignoring those empty on both sides."""
    matches = F.zip_with(
        F.split(left, r"\."),
        F.split(right, r"\."),
        lambda x, y: F.when((x != "") | (y != ""), x == y),
    )
    return _let(
        F.array_compact(matches),
        lambda flags: F.size(F.array_remove(flags, False)) / F.size(flags),
    )
