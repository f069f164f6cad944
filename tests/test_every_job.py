"""Tests for invariants that every job must satisfy."""

import threading

import pytest
from pyspark.sql import DataFrameWriter

from tagloom.cli import JOBS
from tagloom.sources import pacing, web
from tests.support import InputTables, plan_of, unreachable_transport

JOBS_REQUIRING_USER_MODEL = {
    "call_text_service",
    "process_media_folder",
    "similar_images_pretrained",
    "stream_media_folder",
    "train_on_network_outputs",
    "transcribe_open_vocabulary",
}
SUB_JOBS = {
    "index_photos",
    "index_pictures",
    "learn_from_urls",
    "look_up_crawl",
    "merge_photo_index",
    "merge_picture_index",
    "save_models",
    "search_photo_index",
    "search_picture_index",
    "tag_later_uploads",
    "tag_with_saved_chain",
    "train_connected_recogniser",
    "update_photo_index",
    "update_picture_index",
}
FETCH_JOBS = {"download_training_images", "fetch_live_urls", "train_from_urls"}
RATE_LIMITED_JOBS = {"crawl_with_pacing", "refresh_crawl"}
JOB_NAMES = [name for name in JOBS if name not in JOBS_REQUIRING_USER_MODEL | SUB_JOBS]


@pytest.fixture(scope="module")
def run_all(spark, run_ahead):
    """Yield a runner that collects each job's rows and the query plans of its result and writes."""
    thread_state = threading.local()
    original_parquet = DataFrameWriter.parquet
    offline_options = {
        "transport": unreachable_transport(),
        "policy": web.FetchPolicy(max_attempts=1),
    }
    job_options = dict.fromkeys(FETCH_JOBS, offline_options)
    job_options |= dict.fromkeys(
        RATE_LIMITED_JOBS,
        offline_options | {"pace": pacing.RateLimit(per_second=1_000)},
    )

    def record_and_write(writer, *args):
        vars(thread_state).setdefault("plans", []).append(plan_of(writer._df))
        original_parquet(writer, *args)

    def run_job(name, input_dir):
        thread_state.plans = []
        result_df = JOBS[name](spark, input_dir, **job_options.get(name, {}))
        return result_df.collect(), "".join([*thread_state.plans, plan_of(result_df)])

    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(DataFrameWriter, "parquet", record_and_write)
        yield lambda input_dir: run_ahead(lambda name: run_job(name, input_dir))


@pytest.fixture(scope="module")
def on_nothing(run_all, tmp_path_factory):
    return run_all(InputTables(tmp_path_factory.mktemp("empty")).dir)


@pytest.fixture(scope="module")
def on_samples(run_all, small_dir):
    return run_all(small_dir)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_empty_input_returns_empty_result(on_nothing, name):
    rows, _ = on_nothing[name].result()
    assert rows == []


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plans_avoid_cross_joins_single_partitions_and_row_udfs(on_samples, name):
    rows, plans = on_samples[name].result()
    assert rows
    for node in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert node not in plans
