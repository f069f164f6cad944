from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import (
    batches,
    decontamination,
    language,
    language_model,
    main_text,
    packing,
    personal_data,
    queries,
    simhash,
    toxicity,
    warc,
)
from tagloom.sources.storage import new_scratch_dir
from tests.llm.support import split_words
from tests.support import assert_same_rows, load, sorted_rows, session_settings

text_lists = st.lists(st.none() | st.text("aBÉ \n\x0c-_😀", max_size=9), max_size=9)


@given(text_lists, st.integers(0, 3))
def test_split_words_handles_sliced_arrays(texts, start):
    sliced = pa.array(texts, pa.string())[start:]
    patterns = {
        batches.NON_SPACE_MASK: r"\S+",
        batches.NON_PUNCTUATION_MASK: r"[^\s_-]+",
    }
    for byte_mask, pattern in patterns.items():
        words = batches.split_words(sliced, byte_mask)
        expected = [
            (i, w)
            for i, t in enumerate(sliced.to_pylist())
            for w in split_words(t, pattern)
        ]
        assert list(zip(words.owners, words.values.to_pylist())) == expected


@given(text_lists, st.integers(1, 30))
def test_slice_batches_yields_each_row_once(texts, slice_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in batches.slice_batches([batch], "text", slice_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len((t or "").encode()) for t in chunk[1:]) <= slice_bytes
        for chunk in chunks
    )


def docs_to_pages(docs):
    return docs.selectExpr("doc_id AS page_id", "'//a' AS url", "text AS html")


def round_trip_warc(docs):
    chunks = warc.chunk_pages(docs_to_pages(docs), chunk_bytes=1_000)
    archives = warc.write_archives(
        chunks, new_scratch_dir(docs.sparkSession, "archives")
    )
    return warc.resolve_revisits(warc.read_archives(archives))


OPERATORS = {
    "simhash": lambda docs, _: simhash.near_duplicate_groups(docs),
    "decontamination": lambda docs, read: decontamination.find_contamination(
        docs, read("benchmark")
    ),
    "spans": lambda docs, _: personal_data.find_personal_data(docs).selectExpr(
        "string(spans)"
    ),
    "redaction": lambda docs, _: personal_data.redact_personal_data(docs),
    "archives": lambda docs, _: round_trip_warc(docs),
    "main text": lambda docs, _: main_text.extract_main_text(docs_to_pages(docs)),
    "toxicity": lambda docs, read: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, read("labels"))
    ),
    "language": lambda docs, _: language.identify_language(
        docs, language.fit_profiles(docs)
    ),
    "pieces": lambda docs, _: packing.split_into_pieces(
        docs, queries.default_tokenizer_file()
    ).drop("ids"),
    "scores": lambda docs, _: language_model.score_texts(
        docs, language_model.fit_language_model(docs)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_independent_of_arrow_batch_size(spark, large_dir, name):
    def run_operator(rows_per_batch: int) -> list[tuple]:
        conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)}
        with session_settings(spark, conf):
            return sorted_rows(OPERATORS[name](docs, read_table))

    read_table = partial(queries.read_corpus_table, spark, large_dir)
    sample = load(large_dir, "documents")[:3_600]
    assert sample["text"].nbytes > batches.COUNT_SLICE_BYTES
    docs = spark.createDataFrame(sample).coalesce(1)
    assert_same_rows(run_operator(len(sample)), run_operator(300))
