"""DuckDB SQL reference queries for the deterministic jobs in `commands`."""

from tagloom.plans.shared_sql import HOLDOUT_START, to_utc_sql, words

COMMANDS = f"""
commands AS (
    SELECT DISTINCT utterance_id, home_id, said_at, intent, {words("text")} AS tokens
    FROM utterances
),
said AS (
    SELECT *, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM commands
)"""


def _intent_ctes(training_filter: str) -> str:
    return f"""
training AS (
    SELECT * FROM commands WHERE intent IS NOT NULL AND tokens IS NOT NULL AND {training_filter}
),
counts AS (
    SELECT intent, word, count(*) AS n FROM said SEMI JOIN training USING (utterance_id)
    GROUP BY ALL
),
model AS (
    SELECT intent, word, coalesce(n, 0) AS n,
           (coalesce(n, 0) + 1) / sum(coalesce(n, 0) + 1) OVER (PARTITION BY intent) AS likelihood,
           prior
    FROM (SELECT intent, count(*) / (SELECT count(*) FROM training) AS prior,
                 unnest((SELECT list(DISTINCT word) FROM counts)) AS word
          FROM training GROUP BY intent)
    LEFT JOIN counts USING (intent, word)
),
odds AS (
    SELECT utterance_id, intent, exp(joint - max(joint) OVER (PARTITION BY utterance_id)) AS odds
    FROM (SELECT utterance_id, model.intent, ln(prior) + sum(ln(likelihood)) AS joint
          FROM said JOIN model USING (word) GROUP BY utterance_id, model.intent, prior)
),
posteriors AS (
    SELECT *, row_number() OVER (
        PARTITION BY utterance_id ORDER BY round(score, 9) DESC, intent)::INT AS rank
    FROM (SELECT utterance_id, intent, odds / sum(odds) OVER (PARTITION BY utterance_id) AS score
          FROM odds)
),
interpreted AS (
    SELECT c.*, p.intent AS top_intent, score
    FROM commands c LEFT JOIN posteriors p ON p.utterance_id = c.utterance_id AND rank = 1
)"""


INTENTS = _intent_ctes("true")

MENTIONS = f"""
spans AS (
    SELECT DISTINCT utterance_id, (place - 1)::INT AS token_start, kind AS entity_type,
           (place - 1 + len(term))::INT AS token_end, array_to_string(term, ' ') AS mention
    FROM said JOIN (SELECT kind, {words("term")} AS term FROM lexicon
                    WHERE language = 'en' AND kind IN ('Device', 'Operation', 'Room'))
      ON word = term[1] AND tokens[place : place + len(term) - 1] = term
),
mentions AS (
    SELECT * FROM spans s WHERE NOT EXISTS (
        SELECT 1 FROM spans o
        WHERE o.utterance_id = s.utterance_id
          AND o.token_start <= s.token_start AND o.token_end >= s.token_end
          AND o.token_end - o.token_start > s.token_end - s.token_start)
)"""

ACTIONS = f"""
rooms AS (
    SELECT utterance_id, arg_min(mention, token_start) AS room
    FROM mentions WHERE entity_type = 'Room' GROUP BY ALL
),
actions AS (
    SELECT DISTINCT utterance_id, mention AS device, coalesce(room, '') AS room,
           if(top_intent = 'HomeAutomation.TurnOn', 'on', 'off') AS action, home_id,
           {to_utc_sql("said_at")} AS said_at
    FROM interpreted JOIN mentions USING (utterance_id) LEFT JOIN rooms USING (utterance_id)
    WHERE entity_type = 'Device'
      AND top_intent IN ('HomeAutomation.TurnOn', 'HomeAutomation.TurnOff')
)"""

TRAIN_INTENTS = f"WITH {COMMANDS}, {INTENTS} SELECT * FROM model"

SCORE_INTENTS = f"WITH {COMMANDS}, {INTENTS} SELECT * FROM posteriors"

COMMAND_TO_INTENT = f"""
WITH {COMMANDS}, {INTENTS} SELECT utterance_id, top_intent, score FROM interpreted"""

INTENT_CONFUSION = f"""
WITH {COMMANDS}, {_intent_ctes(f"said_at < {HOLDOUT_START}")}
SELECT intent, coalesce(top_intent, '') AS predicted, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY intent) AS share
FROM interpreted WHERE intent IS NOT NULL AND tokens IS NOT NULL AND said_at >= {HOLDOUT_START}
GROUP BY intent, predicted"""

EXTRACT_ENTITIES = f"WITH {COMMANDS}, {MENTIONS} SELECT * FROM mentions"

COMMAND_ACTIONS = (
    f"WITH {COMMANDS}, {INTENTS}, {MENTIONS}, {ACTIONS} SELECT * FROM actions"
)
