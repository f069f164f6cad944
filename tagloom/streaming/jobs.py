"""Structured Streaming jobs.

Each job reads the files added to its input since the last run with the same ``output_dir``,
updates its output table there and returns it. Late data is never dropped, and the result does
not depend on micro-batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import status
from tagloom.functions.scores import NEGATIVE, POSITIVE
from tagloom.functions.text import language_or_default
from tagloom.functions.times import utc_date, utc_hour
from tagloom.operators import (
    crawl,
    inference,
    intents,
    replies,
    sentiment,
    speech,
    training_set,
)
from tagloom.operators.lexicon import can_inline
from tagloom.plans.commands import INTENT_MODEL, train_intents
from tagloom.plans.inputs import read_model_versions
from tagloom.plans.saved_models import MediaModels
from tagloom.plans.spoken_commands import WORD_MODEL, train_recogniser
from tagloom.sources import storage, stored
from tagloom.sources.storage import materialize, resolve_output_dir
from tagloom.sources.tables import read_stream, read_table
from tagloom.streaming import folders
from tagloom.streaming.sinks import (
    AppendedTable,
    MergedTable,
    drain,
    drain_deduplicated,
)
from tagloom.tasks import repartition_small_input

FILES_PER_BATCH = 1_000

_REPLY_STATUSES = (
    status.OK,
    status.UNRECOGNIZED,
    status.INVALID_INPUT,
    status.BACKEND_ERROR,
)


def _merge_stream_into_table(
    table: MergedTable,
    stream: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate a stream by ``key``, merge each transformed batch into ``table`` and return it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(transform(batch_df), batch_id)

    drain_deduplicated(stream, key, process_batch, f"{table.location}/_checkpoint")
    return table.read(stream.sparkSession)


def _make_sum_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in df.drop(*keys).columns)
        )

    return merge


def _count_flag(name: str, condition: Column | bool = True) -> Column:
    return F.lit(condition).cast("bigint").alias(name)


def _load_or_train_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    name: str,
    train: Callable[..., DataFrame],
) -> DataFrame:
    """Load a model from the output directory, or train it on the static tables if it is missing."""
    model = stored.read_published(spark, f"{output_dir}/{name}")
    return train(spark, input_dir, output_dir) if model is None else model


def _repartition_to_cores(df: DataFrame) -> DataFrame:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def stream_training_set(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``uploaded_examples`` with the distinct examples and their upload counts."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*training_set.STORED_EXAMPLE).agg(
            F.sum("n_uploads").alias("n_uploads"),
            F.min("first_added_at").alias("first_added_at"),
            F.max("last_added_at").alias("last_added_at"),
        )

    def compute_metrics(uploads: DataFrame) -> DataFrame:
        return training_set.uploaded_examples(uploads).select(
            *training_set.STORED_EXAMPLE,
            _count_flag("n_uploads"),
            F.col("added_at").alias("first_added_at"),
            F.col("added_at").alias("last_added_at"),
        )

    table = MergedTable(
        f"{resolve_output_dir(spark, output_dir)}/uploaded_examples",
        """project string, url string, tag_id string, n_uploads bigint,
        first_added_at timestamp, last_added_at timestamp""",
        merge,
    )
    uploads = read_stream(spark, input_dir, "training_images", files_per_batch)
    return _merge_stream_into_table(table, uploads, "upload_id", compute_metrics)


def stream_listing_cards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``listing_cards`` with the tagged image links from all listing page visits."""
    seeds = (
        read_table(spark, input_dir, "listing_paths")
        .withColumn("tag_name", F.explode_outer("tag_names"))
        .groupBy("project", crawl.listing_url().alias("url"))
        .agg(F.collect_set("tag_name").alias("tag_names"))
    )
    seeds = materialize(seeds, "seeds")

    def merge(df: DataFrame) -> DataFrame:
        is_first_tag = F.coalesce("pos", F.lit(0)) == 0
        return (
            df.select("*", F.posexplode_outer("tag_names").alias("pos", "tag_name"))
            .groupBy("project", "url")
            .agg(
                F.sort_array(F.collect_set("tag_name")).alias("tag_names"),
                F.sum(F.when(is_first_tag, F.col("n_visits"))).alias("n_visits"),
                F.min("first_seen_at").alias("first_seen_at"),
            )
        )

    def compute_metrics(pages: DataFrame) -> DataFrame:
        return pages.join(seeds, "url").select(
            "project",
            F.explode("links").alias("url"),
            "tag_names",
            _count_flag("n_visits"),
            F.col("fetched_at").alias("first_seen_at"),
        )

    table = MergedTable(
        f"{resolve_output_dir(spark, output_dir)}/listing_cards",
        """project string, url string, tag_names array<string>, n_visits bigint,
        first_seen_at timestamp""",
        merge,
    )
    pages = (
        crawl.filter_successful_responses(
            read_stream(spark, input_dir, "http_responses", files_per_batch)
        )
        .filter(F.col("service") == crawl.PAGE_SERVICE)
        .select("response_id", "url", "fetched_at", "content")
    )
    return _merge_stream_into_table(
        table, crawl.extract_card_links(pages), "response_id", compute_metrics
    )


def stream_brand_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``brand_sentiment`` with daily sentiment metrics per brand."""
    lexicon = read_table(spark, input_dir, "lexicon")

    def score_posts(posts: DataFrame) -> DataFrame:
        return sentiment.with_sentiment(posts, lexicon).select(
            "doc_id",
            F.coalesce("brand", F.lit("")).alias("brand"),
            utc_date("posted_at").alias("posted_on"),
            _count_flag("n_docs"),
            _count_flag("n_positive", F.col("sentiment") == POSITIVE),
            _count_flag("n_without_hits", F.col("n_hits") == 0),
            F.col("score").alias("total_score"),
        )

    table = MergedTable(
        f"{resolve_output_dir(spark, output_dir)}/brand_sentiment",
        """brand string, posted_on date, n_docs bigint, n_positive bigint, n_without_hits bigint,
        total_score double""",
        _make_sum_merger("brand", "posted_on"),
    )
    posts = (
        read_stream(spark, input_dir, "text_docs", files_per_batch)
        .filter(F.isnotnull("text"))
        .withColumn("language", language_or_default("language"))
        .select("doc_id", "language", "text", "brand", "posted_at")
    )
    if can_inline(lexicon, [POSITIVE, NEGATIVE]):
        daily_df = _merge_stream_into_table(
            table, score_posts(posts), "doc_id", lambda df: df.drop("doc_id")
        )
    else:
        # A large lexicon needs a join and a re-aggregation, which must run on a batch DataFrame.
        daily_df = _merge_stream_into_table(
            table, posts, "doc_id", lambda df: score_posts(df).drop("doc_id")
        )
    return daily_df.withColumn(
        "mean_score", F.col("total_score") / F.col("n_docs")
    ).drop("total_score")


def stream_command_intents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``hourly_intents`` with the number of typed commands per hour and top intent."""
    output_dir = resolve_output_dir(spark, output_dir)
    model = _load_or_train_model(
        spark, input_dir, output_dir, INTENT_MODEL, train_intents
    )

    def compute_metrics(commands: DataFrame) -> DataFrame:
        return intents.with_top_intent(commands, model).select(
            utc_hour("said_at").alias("hour_start"),
            F.coalesce("top_intent", F.lit("")).alias("top_intent"),
            _count_flag("n_commands"),
            F.col("score").alias("total_score"),
        )

    table = MergedTable(
        f"{output_dir}/hourly_intents",
        "hour_start timestamp, top_intent string, n_commands bigint, total_score double",
        _make_sum_merger("hour_start", "top_intent"),
    )
    commands = read_stream(spark, input_dir, "utterances", files_per_batch).select(
        "utterance_id", "said_at", "text"
    )
    hourly_df = _merge_stream_into_table(
        table, commands, "utterance_id", compute_metrics
    )
    mean_score = F.col("total_score") / F.col("n_commands")
    return hourly_df.withColumn("mean_score", mean_score).drop("total_score")


def stream_device_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``device_states`` with the state set by each device's latest command by event time."""
    output_dir = resolve_output_dir(spark, output_dir)
    model = _load_or_train_model(
        spark, input_dir, output_dir, INTENT_MODEL, train_intents
    )
    lexicon = read_table(spark, input_dir, "lexicon")
    device_keys = ["home_id", "room", "device"]
    command_columns = ["state", "utterance_id", "said_at"]

    def merge(df: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct(*command_columns), F.struct("said_at", "utterance_id")
        )
        return (
            df.groupBy(*device_keys)
            .agg(latest.alias("latest"), F.sum("n_commands").alias("n_commands"))
            .select(*device_keys, "latest.*", "n_commands")
        )

    def extract_states(commands: DataFrame) -> DataFrame:
        # Partition by id once so that extracting the actions needs no further shuffle.
        partitioned_df = repartition_small_input(
            commands.repartition("utterance_id"), "utterance_id"
        )
        actions = intents.extract_device_actions(partitioned_df, model, lexicon)
        states = actions.withColumnRenamed("action", "state")
        return states.select(*device_keys, *command_columns, _count_flag("n_commands"))

    table = MergedTable(
        f"{output_dir}/device_states",
        """home_id bigint, room string, device string, state string, utterance_id bigint,
        said_at timestamp, n_commands bigint""",
        merge,
    )
    commands = (
        read_stream(spark, input_dir, "utterances", files_per_batch)
        .filter(F.isnotnull("home_id"))
        .select("utterance_id", "home_id", "said_at", "text")
    )
    return _merge_stream_into_table(table, commands, "utterance_id", extract_states)


def stream_reply_errors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``reply_errors`` with response counts per service, hour and status."""

    def compute_metrics(status_df: DataFrame) -> DataFrame:
        status_flags = (
            _count_flag(f"n_{name}", F.col("status") == name)
            for name in _REPLY_STATUSES
        )
        return status_df.select(
            "service", "hour_start", _count_flag("n_replies"), *status_flags
        )

    counts_ddl = ", ".join(f"n_{name} bigint" for name in ("replies", *_REPLY_STATUSES))
    table = MergedTable(
        f"{resolve_output_dir(spark, output_dir)}/reply_errors",
        f"service string, hour_start timestamp, {counts_ddl}",
        _make_sum_merger("service", "hour_start"),
    )
    responses = read_stream(spark, input_dir, "http_responses", files_per_batch)
    status_df = replies.filter_service_responses(responses).select(
        "response_id",
        "service",
        utc_hour("fetched_at").alias("hour_start"),
        replies.response_status().alias("status"),
    )
    return _merge_stream_into_table(table, status_df, "response_id", compute_metrics)


def stream_classify_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Classify new images with their project's default model and append to ``picture_labels``."""
    output_dir = resolve_output_dir(spark, output_dir)
    model_versions = read_model_versions(spark, input_dir, output_dir)
    table = AppendedTable(
        f"{output_dir}/picture_labels",
        "file_id bigint, status string, iteration_id bigint, label string, probability double",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            inference.classify(_repartition_to_cores(batch_df), model_versions),
            batch_id,
        )

    images = read_stream(spark, input_dir, "image_files", files_per_batch)
    drain(
        images.select("file_id", "project", "content"),
        process_batch,
        f"{table.location}/_checkpoint",
    )
    return table.read(spark)


def stream_speech_to_intent(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Transcribe and classify new clips, appending to ``heard_commands`` or ``rejected_clips``."""
    output_dir = resolve_output_dir(spark, output_dir)
    word_model = _load_or_train_model(
        spark, input_dir, output_dir, WORD_MODEL, train_recogniser
    )
    intent_model = _load_or_train_model(
        spark, input_dir, output_dir, INTENT_MODEL, train_intents
    )
    schema = "clip_id bigint, is_readable boolean, status string, text string, top_intent string"
    accepted_table = AppendedTable(f"{output_dir}/heard_commands", schema)
    rejected_table = AppendedTable(f"{output_dir}/rejected_clips", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        transcripts = speech.transcribe(_repartition_to_cores(batch_df), word_model)
        results = materialize(
            intents.classify_transcripts(transcripts, intent_model).drop("score"),
            "heard",
        )
        accepted_table.add(results.filter(F.col("status") == status.OK), batch_id)
        rejected_table.add(results.filter(F.col("status") != status.OK), batch_id)

    clips = read_stream(spark, input_dir, "audio_clips", files_per_batch)
    drain(
        clips.select("clip_id", "content"),
        process_batch,
        f"{accepted_table.location}/_checkpoint",
    )
    return accepted_table.read(spark).unionByName(rejected_table.read(spark))


def stream_media_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    project: str,
    connected: bool = False,
    state_dir: str | None = None,
    files_per_batch: int = folders.FILES_PER_BATCH,
    watch_seconds: float = 0.0,
    settle_seconds: float = 0.0,
) -> DataFrame:
    """Classify each new image and transcribe each new clip under a plain directory, exactly once.

    Results are appended to ``arrived_media``, and unreadable or unrecognized files to
    ``rejected_arrived_media``. Stream state is stored next to these tables, or in ``state_dir``.
    ``run_no`` identifies the run that processed a file; after the first run, it only increments
    for runs that find new files. If files are written in place, set ``settle_seconds`` to how
    long a file must remain unchanged to be considered complete.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    state_dir = state_dir or f"{output_dir}/arrived_media_state"
    folder = folders.WatchedFolder(spark, input_dir, state_dir, settle_seconds)
    models = MediaModels(spark, model_dir, project, connected)
    schema = """path string, run_no int, n_bytes bigint, kind string, status string, label string,
        probability double, text string"""
    accepted_table = AppendedTable(
        folder.outside(f"{output_dir}/arrived_media"), schema
    )
    rejected_table = AppendedTable(f"{output_dir}/rejected_arrived_media", schema)
    run_no = len(stored.list_partition_numbers(spark, f"{state_dir}/runs", "run")) + 1

    def record_run() -> None:
        storage.make_folder(spark, f"{state_dir}/runs/run={run_no}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_run()
        with storage.temporary_folder(spark, "described") as staging_dir:
            models.describe(batch_df).withColumn("run_no", F.lit(run_no)).write.parquet(
                staging_dir
            )
            results = spark.read.schema(schema).parquet(staging_dir)
            accepted_table.add(results.filter(F.col("status") == status.OK), batch_id)
            rejected_table.add(results.filter(F.col("status") != status.OK), batch_id)

    if run_no == 1:
        record_run()
    folder.drain(process_batch, files_per_batch, watch_seconds)
    return accepted_table.read(spark).unionByName(rejected_table.read(spark))
