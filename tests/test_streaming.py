from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tagloom.operators import lexicon
from tagloom.plans import commands, crawling, scoring, spoken_commands
from tagloom.sources import stored
from tagloom.streaming import jobs, jobs_sql, sinks
from tagloom.streaming.sinks import MergedTable
from tests.support import assert_matches_sql, assert_same_rows, load, sorted_rows

STATIC_TABLES = ("lexicon", "listing_paths", "model_iterations")


@pytest.fixture
def interrupted(spark, small_dir, tables, output_dir, monkeypatch):
    """Return a runner that streams a table in two parts, with the older half arriving late.

    The first run fails after the sink commits its batch but before Spark checkpoints the commit.
    """

    def run_with_restart(job, table: str, n_redelivered: int):
        for name in STATIC_TABLES:
            tables.add_file(name, load(small_dir, name))
        rows = load(small_dir, table)
        midpoint = len(rows) // 2
        original_commit = stored.commit_folder

        def commit_then_fail(*args):
            original_commit(*args)
            raise InterruptedError

        tables.add_file(table, rows[midpoint:])
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(stored, "commit_folder", commit_then_fail)
            job(spark, tables.dir, output_dir)
        tables.add_file(table, rows[: midpoint + n_redelivered])
        return job(spark, tables.dir, output_dir)

    return run_with_restart


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_training_set", "training_images"),
        ("stream_brand_sentiment", "text_docs"),
        ("stream_command_intents", "utterances"),
        ("stream_device_state", "utterances"),
        ("stream_reply_errors", "http_responses"),
    ],
)
def test_aggregates_are_correct_after_restart_with_late_and_duplicate_rows(
    spark, small_dir, output_dir, interrupted, name, table
):
    if table == "utterances":
        commands.train_intents(spark, small_dir, output_dir)
    result_df = interrupted(getattr(jobs, name), table, n_redelivered=100)
    assert_matches_sql(result_df, small_dir, getattr(jobs_sql, name.upper()))


def test_brand_sentiment_handles_lexicon_above_inline_limit(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(lexicon, "MAX_INLINE_TERMS", 1)
    daily_sentiment_df = jobs.stream_brand_sentiment(spark, small_dir)
    assert_matches_sql(daily_sentiment_df, small_dir, jobs_sql.STREAM_BRAND_SENTIMENT)


@pytest.mark.parametrize("name", ["brand_sentiment", "reply_errors", "listing_cards"])
def test_deduplicated_stream_excludes_payload_columns(
    spark, small_dir, monkeypatch, name
):
    streams = []
    monkeypatch.setattr(sinks, "drain", lambda stream, *_: streams.append(stream))
    getattr(jobs, f"stream_{name}")(spark, small_dir)
    assert not {"text", "content"} & set(streams[0].columns)
    uses_map_in_arrow = (
        "MapInArrow" in streams[0]._jdf.queryExecution().analyzed().toString()
    )
    assert uses_map_in_arrow == (name == "listing_cards")


def test_listing_cards_aggregate_all_page_fetches(spark, small_dir, interrupted):
    listings_by_url = defaultdict(list)
    for row in load(small_dir, "listing_paths").to_pylist():
        listings_by_url[
            f"{row['base_url'].rstrip('/')}/{row['path'].lstrip('/')}"
        ].append(row)
    responses = {
        row["response_id"]: row for row in load(small_dir, "http_responses").to_pylist()
    }
    tag_names = defaultdict(set)
    fetch_times = defaultdict(dict)
    for response_id, _, src in sorted_rows(
        crawling.extract_cards(spark, small_dir).filter("src != ''")
    ):
        for listing in listings_by_url[responses[response_id]["url"]]:
            tag_names[listing["project"], src] |= set(listing["tag_names"] or ()) - {
                None
            }
            fetch_times[listing["project"], src][response_id] = responses[response_id][
                "fetched_at"
            ]
    assert_same_rows(
        sorted_rows(
            interrupted(jobs.stream_listing_cards, "http_responses", n_redelivered=100)
        ),
        [
            (*key, sorted(tag_names[key]), len(times), min(times.values()))
            for key, times in fetch_times.items()
        ],
    )


def test_streaming_image_labels_match_batch_job(spark, small_dir, interrupted):
    streamed_df = interrupted(
        jobs.stream_classify_images, "image_files", n_redelivered=0
    )
    assert sorted_rows(streamed_df) == sorted_rows(
        scoring.classify_image_files(spark, small_dir)
    )


def test_streaming_speech_intents_match_batch_job(
    spark, small_dir, output_dir, interrupted
):
    batch_df = spoken_commands.speech_to_intent(spark, small_dir, output_dir)
    streamed_df = interrupted(
        jobs.stream_speech_to_intent, "audio_clips", n_redelivered=0
    )
    assert sorted_rows(streamed_df) == sorted_rows(batch_df.drop("score"))


def test_small_batches_do_not_rewrite_the_table(spark, output_dir):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(output_dir, "id bigint, n bigint", sum_by_id)
    for batch_id, size in [
        (0, 20_000),
        (1, 5),
        (1, 5),
        (2, 15_000),
        (3, 2),
        (3, 2),
        (4, 1),
    ]:
        table.add(spark.range(size).withColumn("n", F.lit(1)), batch_id)
    committed_dirs = sorted(
        path.parent.name for path in Path(output_dir).rglob("_SUCCESS")
    )
    assert committed_dirs == ["batch=1", "batch=2", "batch=4", "merged=0", "merged=3"]
    counts = sorted_rows(table.read(spark).groupBy("n").count())
    assert counts == [(1, 5_000), (2, 14_995), (3, 3), (4, 1), (5, 1)]
