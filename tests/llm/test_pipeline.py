import random
from itertools import compress

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagloom.llm import language
from tagloom.sources.storage import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_df, with_conflicting_columns
from tests.llm.test_packing import CHUNK_COLUMNS, count_sequences, reference_chunks
from tests.support import assert_same_rows, load, sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, rows, benchmark_texts):
    doc_rows = [
        (n, text, "en" if n else None, None, len(text or "")) for n, text in rows
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, doc_rows))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = make_df(spark, "item_id long, text string", enumerate(benchmark_texts))
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_each_stage_changes_only_targeted_documents(spark, small_dir, tmp_path):
    sample = sorted_rows(load(small_dir, "documents"), "doc_id", "text", "lang")
    words = [
        w
        for _, t, lang in sample
        if lang == "en"
        for w in t.split()
        if w.encode().isalpha()
    ]
    texts = (" ".join(random.Random(seed).choices(words, k=200)) for seed in range(5))
    clean, duplicated, contaminated, pii_prefix, benchmark_text = texts
    rows = [
        (10, clean),
        (11, duplicated),
        (12, duplicated.upper()),
        (13, f"{contaminated} {benchmark_text[-300:]}"),
        (14, benchmark_text),
        # The email address is synthetic.
        (15, f"{pii_prefix} jo [at] example.org"),
        (16, "12 + 34"),
        (17, None),
    ]
    docs = write_corpus(spark, tmp_path, rows, [benchmark_text])
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, str(tmp_path)), name)
        assert result.dtypes == docs.dtypes
        ids_by_stage.append([n for (n,) in sorted_rows(result, "doc_id")])
        docs = result
    assert ids_by_stage == [
        [10, 11, 12, 13, 14, 15],
        [10, 11, 13, 14, 15],
        *[[10, 11, 13, 15]] * 2,
    ]
    final = dict(sorted_rows(docs, "doc_id", "text"))
    assert (final[10], final[11], final[15]) == (
        clean,
        duplicated,
        f"{pii_prefix} <EMAIL>",
    )
    assert (
        final[13].startswith(contaminated) and len(final[13]) < len(contaminated) + 30
    )
    assert docs.filter(F.length("text") != F.col("n_chars")).isEmpty()

    packed = corpus_pipeline.run(spark, str(tmp_path))
    expected = reference_chunks(
        final.items(), corpus_pipeline.default_tokenizer_file(), 1_024
    )
    assert_same_rows(sorted_rows(packed, *CHUNK_COLUMNS), expected)
    assert count_sequences(packed, 1_024) > 0


@pytest.mark.parametrize(
    "labels", ["nullif(lang, lang)", "if(lang = 'en', lang, NULL)", None]
)
def test_keeps_documents_with_missing_language_labels(spark, small_dir, labels):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = docs.withColumn("lang", F.expr(labels)) if labels else docs.drop("lang")
    assert (
        corpus_pipeline.keep_identified(spark, docs, small_dir).count()
        >= 0.995 * docs.count()
    )


def test_language_filter_uses_saved_profiles(spark, tmp_path):
    rows = [(1, "the cat and the dog"), (2, "кот и собака")]
    docs = write_corpus(spark, tmp_path, rows, [])
    profiles = language.fit_profiles(docs.filter("doc_id = 2"))
    profiles.save(spark, f"{tmp_path}/language_profiles.parquet")
    assert sorted_rows(
        corpus_pipeline.keep_identified(spark, docs, str(tmp_path)), "doc_id"
    ) == [(2,)]


def reference_identified_rows(rows: list[tuple]) -> list[tuple]:
    """Return rows with above-chance cosine similarity to the labelled or unlabelled prototype."""
    vectors = np.array([language.compute_profile(text) for _, text in rows], float)
    is_labelled = np.array([bool(doc_id) for doc_id, _ in rows])
    prototypes = (vectors[mask].sum(axis=0) for mask in (is_labelled, ~is_labelled))
    scores = np.max([vectors @ p / np.linalg.norm(p) for p in prototypes], axis=0)
    return list(compress(rows, scores > 3 / 32 * np.linalg.norm(vectors, axis=1)))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name):
    docs = write_corpus(spark, tmp_path, EDGE_CASE_ROWS, [None, "", "quite another"])
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    if name == "packing":
        expected = reference_chunks(
            EDGE_CASE_ROWS, corpus_pipeline.default_tokenizer_file(), 1_024
        )
        assert_same_rows(sorted_rows(result, *CHUNK_COLUMNS), expected)
        return
    expected_by_stage = {
        "language_id": reference_identified_rows(EDGE_CASE_ROWS),
        "simhash_near_dedup": [
            EDGE_CASE_ROWS[0],
            *EDGE_CASE_ROWS[3:8],
            *EDGE_CASE_ROWS[9:],
        ],
        "decontamination": [*EDGE_CASE_ROWS[:10], *EDGE_CASE_ROWS[11:]],
        "pii": EDGE_CASE_ROWS,
    }
    assert result.dtypes == docs.dtypes
    assert_same_rows(sorted_rows(result, "doc_id", "text"), expected_by_stage[name])


def test_edge_case_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, EDGE_CASE_ROWS, [None, ""])
    assert count_sequences(corpus_pipeline.run(spark, str(tmp_path)), 1_024) > 100


def test_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
