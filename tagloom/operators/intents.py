"""Intent classification and device action extraction for home automation commands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.text import words
from tagloom.operators import naive_bayes
from tagloom.operators.entities import DEVICE, ROOM, find_mentions

INTENT_ACTIONS = {"HomeAutomation.TurnOn": "on", "HomeAutomation.TurnOff": "off"}


def train_intent_model(commands: DataFrame) -> DataFrame:
    """Train a naive Bayes intent classifier on the labelled commands.

    Returns ``intent``, ``word``, ``n``, ``likelihood`` and ``prior``. Stop words are kept, since
    "on" and "off" determine the intent.
    """
    labelled = commands.filter(F.isnotnull("intent") & F.isnotnull("text"))
    examples = labelled.select(
        F.col("intent").alias("label"), words("text").alias("tokens")
    )
    return naive_bayes.fit(examples).withColumnsRenamed(
        {"label": "intent", "token": "word"}
    )


def with_intent_posteriors(commands: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``text`` with the ranked ``posteriors`` of all intents."""
    return naive_bayes.with_posteriors(
        commands.withColumn("tokens", words("text")).drop("text"),
        model.withColumnsRenamed({"intent": "label", "word": "token"}),
    )


def with_top_intent(commands: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``text`` with ``top_intent`` and ``score``; null if no word is in the vocabulary."""
    return (
        with_intent_posteriors(commands, model)
        .withColumn("best", F.get("posteriors", 0))
        .withColumns({"top_intent": F.col("best.label"), "score": F.col("best.score")})
        .drop("posteriors", "best")
    )


def classify_transcripts(transcripts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``top_intent`` and ``score`` to transcripts. Rows without text are preserved."""
    classified = with_top_intent(transcripts.withColumn("heard", F.col("text")), model)
    return classified.withColumnRenamed("heard", "text")


def extract_device_actions(
    commands: DataFrame, model: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return one row per device that a command turns on or off, with the first room mentioned."""
    action_map = F.map_from_arrays(
        F.lit(list(INTENT_ACTIONS)), F.lit(list(INTENT_ACTIONS.values()))
    )
    action_commands = (
        with_top_intent(
            commands.select("utterance_id", "home_id", "said_at", "text"), model
        )
        .withColumn("action", F.try_element_at(action_map, "top_intent"))
        .filter(F.isnotnull("action"))
    )
    entity_type = F.col("entity_type")
    mention = F.col("mention")
    first_room = F.min(
        F.when(entity_type == ROOM, F.struct("token_start", mention))
    ).mention
    targets = (
        find_mentions(commands, lexicon)
        .groupBy("utterance_id")
        .agg(
            F.collect_set(F.when(entity_type == DEVICE, mention)).alias("devices"),
            F.coalesce(first_room, F.lit("")).alias("room"),
        )
    )
    return action_commands.join(targets, "utterance_id").select(
        "utterance_id",
        F.explode("devices").alias("device"),
        "room",
        "action",
        "home_id",
        "said_at",
    )
