import pytest

from tagloom.operators import entities
from tagloom.plans import commands, commands_sql
from tests.support import (
    assert_matches_sql,
    utc_datetime,
    load,
    sorted_rows,
    session_settings,
)

ON = "HomeAutomation.TurnOn"
OFF = "HomeAutomation.TurnOff"


@pytest.fixture
def home(tables):
    tables.add(
        "lexicon",
        "term kind",
        *(
            (term, "Room")
            for term in ("room", "Living  Room", "living room", "garden", "?!")
        ),
        *(
            (term, "Device")
            for term in ("lamp", "room fan", "fan", "garden", "big garden lamp")
        ),
        ("on", "Operation"),
        ("the", "stop"),
        language="en",
    )
    tables.add("lexicon", "term kind language", ("off", "Operation", "de"))
    # Synthetic commands.
    rows = [
        (1, "lamp on", ON, utc_datetime(1)),
        (2, "lamp off", OFF, utc_datetime(1)),
        (3, "🙂", "None", utc_datetime(1)),
        (4, None, ON, utc_datetime(1)),
        (5, "ON: the living-room fan, lamp, lamp and garden", None, utc_datetime(3)),
        (6, "big garden lamp off", None, utc_datetime(3)),
        (7, "lamp", None, utc_datetime(3)),
        (8, "fan " + "on " * 3000, None, utc_datetime(3)),
        (9, "unheard", None, utc_datetime(3)),
        (10, "", "none", utc_datetime(3)),
    ]
    tables.add(
        "utterances", "utterance_id text intent said_at", *rows, rows[0], rows[4]
    )
    return tables


@pytest.mark.parametrize(
    "name", ["train_intents", "score_intents", "intent_confusion", "command_actions"]
)
def test_edge_case_commands_match_sql(spark, home, name):
    result_df = getattr(commands, name)(spark, home.dir)
    assert_matches_sql(result_df, home.dir, getattr(commands_sql, name.upper()))


def test_intent_prediction_handles_ties_long_texts_and_unknown_words(spark, home):
    predictions = {
        row[0]: row[1:]
        for row in sorted_rows(commands.command_to_intent(spark, home.dir))
    }
    assert predictions[7] == (OFF, pytest.approx(0.4 / (0.4 + 0.4 + 1 / 3 + 1 / 3)))
    assert predictions[8] == (ON, 1.0)
    assert predictions[3] == predictions[4] == predictions[9] == (None, None)


def test_drops_nested_mentions_and_keeps_partial_overlaps(spark, home):
    mentions_df = commands.extract_entities(spark, home.dir)
    assert_matches_sql(mentions_df, home.dir, commands_sql.EXTRACT_ENTITIES)
    assert sorted_rows(
        mentions_df.filter("utterance_id IN (5, 6) AND mention != 'lamp'")
    ) == [
        (5, 0, "Operation", 1, "on"),
        (5, 2, "Room", 4, "living room"),
        (5, 3, "Device", 5, "room fan"),
        (5, 8, "Device", 9, "garden"),
        (5, 8, "Room", 9, "garden"),
        (6, 0, "Device", 3, "big garden lamp"),
    ]


def test_predicts_intents_for_common_commands(spark, tables, small_dir):
    # Synthetic commands.
    expected = {
        "turn lights on": ON,
        "turn off the lights": OFF,
        "Switch on the light": ON,
        "Turn off the light": OFF,
        "Would you switch the lights on, please?": ON,
    }
    tables.add_file("utterances", load(small_dir, "utterances"))
    tables.add("utterances", "utterance_id text", *enumerate(expected, -len(expected)))
    predictions = sorted_rows(
        commands.command_to_intent(spark, tables.dir).filter("utterance_id < 0")
    )
    assert [row[1] for row in predictions] == list(expected.values())


def test_entity_tagger_f1_on_held_out_commands(spark, small_dir):
    held_out_entities = {
        row["utterance_id"]: row["entities"]
        for row in load(small_dir, "utterances").to_pylist()
        if row["entities"] is not None and row["said_at"] >= utc_datetime(3)
    }
    expected = {
        (utterance_id, span["token_start"], span["token_end"], span["type"])
        for utterance_id, spans in held_out_entities.items()
        for span in spans
    }
    mentions = sorted_rows(commands.train_entity_tagger(spark, small_dir))
    for mention, next_mention in zip(mentions, mentions[1:]):
        assert mention[2] - mention[1] == len(mention[4].split())
        assert mention[0] != next_mention[0] or mention[2] <= next_mention[1]
    predicted = {row[:4] for row in mentions if row[0] in held_out_entities}
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) >= 0.95


def test_entity_tagger_tags_unseen_words_from_context(spark, tables):
    # Synthetic commands.
    device_spans = [{"type": "Device", "token_start": 2, "token_end": 3}]
    tables.add(
        "utterances",
        "utterance_id text entities said_at",
        (1, "turn the fan on", device_spans, utc_datetime(1)),
        (2, "turn the lamp on", [*device_spans, None], utc_datetime(1)),
        (3, None, device_spans, utc_datetime(1)),
        (4, "Turn the KETTLE on!", [], utc_datetime(3)),
        (5, "", None, utc_datetime(3)),
    )
    mentions_df = commands.train_entity_tagger(spark, tables.dir).filter(
        "utterance_id > 2"
    )
    assert sorted_rows(mentions_df) == [(4, 2, 3, "Device", "kettle")]


def test_entity_tagger_does_not_truncate_long_commands(spark, tables):
    spans = [
        {"type": "Device", "token_start": n, "token_end": n + 2}
        for n in range(0, 90_000, 3)
    ]
    tables.add(
        "utterances",
        "utterance_id text entities",
        (1, "desk lamp and " * 30_000, spans),
    )
    mentions_df = commands.train_entity_tagger(spark, tables.dir)
    assert sorted_rows(mentions_df.groupBy("mention").count()) == [
        ("desk lamp", 30_000)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_entity_tagger_partition_count_scales_with_text_size(
    spark, tables, monkeypatch, broadcast_limit
):
    # A synthetic command.
    text = "turn the fan on"
    device_spans = [{"type": "Device", "token_start": 2, "token_end": 3}]
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    ids = range(10 * n_tasks)
    tables.add(
        "utterances", "utterance_id", *zip(ids), text=text, entities=device_spans
    )
    monkeypatch.setattr(entities, "CHARACTERS_PER_TASK", 10 * len(text))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        mentions_df = commands.train_entity_tagger(spark, tables.dir)
        assert sorted_rows(mentions_df) == [(n, 2, 3, "Device", "fan") for n in ids]
        assert mentions_df.rdd.getNumPartitions() == n_tasks


def test_trains_and_scores_over_a_thousand_intents(spark, tables):
    rows = [(n, f"word{n % 40}", f"intent{n:04}") for n in range(1_001)]
    tables.add("utterances", "utterance_id text intent", *rows)
    predictions = sorted_rows(
        commands.command_to_intent(spark, tables.dir), "utterance_id", "top_intent"
    )
    assert predictions == [(n, f"intent{n % 40:04}") for n in range(1_001)]
