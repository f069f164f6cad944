"""Intent classification, entity extraction and device actions for smart home text commands."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.times import HOLDOUT_START
from tagloom.operators import entities, intents
from tagloom.sources import stored
from tagloom.sources.storage import resolve_output_dir
from tagloom.sources.tables import read_table
from tagloom.tasks import deduplicate_by_key

INTENT_MODEL = "intent_model"


def _read_commands(
    spark: SparkSession, input_dir: str, only: Column | None = None
) -> DataFrame:
    utterances = read_table(spark, input_dir, "utterances")
    return deduplicate_by_key(
        utterances if only is None else utterances.filter(only), "utterance_id"
    )


def _is_labelled() -> Column:
    return F.isnotnull("intent") & F.isnotnull("text")


def _train_intent_model(
    spark: SparkSession, input_dir: str, before: datetime | None = None
) -> DataFrame:
    training_filter = (
        _is_labelled()
        if before is None
        else _is_labelled() & (F.col("said_at") < before)
    )
    return intents.train_intent_model(_read_commands(spark, input_dir, training_filter))


def train_intents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime | None = None,
) -> DataFrame:
    """Train the naive Bayes model on the labelled commands and publish it as ``intent_model``."""
    model_path = f"{resolve_output_dir(spark, output_dir)}/{INTENT_MODEL}"
    return stored.publish(_train_intent_model(spark, input_dir, before), model_path)


def command_to_intent(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Train or load the intent model and publish each command's top intent as ``intents``."""
    output_dir = resolve_output_dir(spark, output_dir)
    if model_dir is None:
        model = train_intents(spark, input_dir, output_dir)
    else:
        model = stored.require_published(spark, f"{model_dir}/{INTENT_MODEL}")
    commands = _read_commands(spark, input_dir).select("utterance_id", "text")
    return stored.publish(
        intents.with_top_intent(commands, model), f"{output_dir}/intents"
    )


def score_intents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score and rank all intents for each command with at least one in-vocabulary word."""
    commands = _read_commands(spark, input_dir).select("utterance_id", "text")
    return (
        intents.with_intent_posteriors(commands, _train_intent_model(spark, input_dir))
        .select(
            "utterance_id", F.posexplode_outer("posteriors").alias("pos", "posterior")
        )
        .filter(F.isnotnull("pos"))
        .select(
            "utterance_id",
            F.col("posterior.label").alias("intent"),
            "posterior.score",
            (F.col("pos") + 1).alias("rank"),
        )
    )


def intent_confusion(
    spark: SparkSession, input_dir: str, *, before: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the holdout confusion matrix, splitting the labelled commands at ``before``."""
    model = _train_intent_model(spark, input_dir, before)
    holdout = _read_commands(
        spark, input_dir, _is_labelled() & (F.col("said_at") >= before)
    )
    return (
        intents.with_top_intent(holdout.select("utterance_id", "intent", "text"), model)
        .groupBy("intent", F.coalesce("top_intent", F.lit("")).alias("predicted"))
        .agg(F.count("*").alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("intent")))
    )


def extract_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract Device, Operation and Room mentions from each command by lexicon matching."""
    lexicon = read_table(spark, input_dir, "lexicon")
    return entities.find_mentions(_read_commands(spark, input_dir), lexicon).select(
        "utterance_id", "token_start", "entity_type", "token_end", "mention"
    )


def train_entity_tagger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train an entity tagger on annotated commands earlier than ``before`` and tag all commands.

    The model is published as ``entity_tagger``, and tagging uses the published copy.
    """
    annotated = _read_commands(
        spark, input_dir, F.isnotnull("entities") & (F.col("said_at") < before)
    )
    tagger = stored.publish(
        entities.train_tagger(annotated),
        f"{resolve_output_dir(spark, output_dir)}/entity_tagger",
    )
    return entities.tag_mentions(_read_commands(spark, input_dir), tagger)


def command_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Combine intents and entities into on/off actions with their target device and room."""
    return intents.extract_device_actions(
        _read_commands(spark, input_dir),
        _train_intent_model(spark, input_dir),
        read_table(spark, input_dir, "lexicon"),
    )
