"""DuckDB SQL reference implementations of the `spoken_commands` jobs with deterministic results."""

from tagloom.plans.shared_sql import HOLDOUT_START, words

TRAIN_WORD_ORDER = f"""
WITH texts AS (
    SELECT text
    FROM (SELECT DISTINCT utterance_id, text FROM utterances WHERE said_at < {HOLDOUT_START})
    UNION ALL
    SELECT transcript FROM audio_clips WHERE modified_at < {HOLDOUT_START}
),
pairs AS (
    SELECT unnest([''] || tokens) AS previous, unnest(tokens || ['']) AS word
    FROM (SELECT {words("text")} AS tokens FROM texts) WHERE len(tokens) > 0
),
counts AS (SELECT previous, word, count(*) AS n FROM pairs GROUP BY ALL),
shares AS (
    SELECT *, sum(n) OVER (PARTITION BY previous) AS n_after,
           0.75::DOUBLE * count(*) OVER (PARTITION BY previous) / n_after AS backoff,
           (count(*) OVER (PARTITION BY word) + 1)
           / (SELECT count(*) + count(DISTINCT word) + 1 FROM counts) AS base
    FROM counts
)
SELECT previous, word, n, (n - 0.75::DOUBLE) / n_after + backoff * base AS probability,
       backoff, base
FROM shares"""
