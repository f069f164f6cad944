"""DuckDB SQL equivalents of the final tables of the streaming jobs that need no decoding."""

from tagloom.plans.commands_sql import ACTIONS, COMMANDS, INTENTS, MENTIONS
from tagloom.plans.documents_sql import POSTS
from tagloom.plans.service_calls_sql import REPLIES
from tagloom.plans.shared_sql import UPLOADED_CTE, to_utc_sql

STREAM_TRAINING_SET = f"""
WITH {UPLOADED_CTE}
SELECT project, url, tag_id, count(*) AS n_uploads, {to_utc_sql("min(added_at)")} AS first_added_at,
       {to_utc_sql("max(added_at)")} AS last_added_at
FROM uploaded GROUP BY ALL"""

STREAM_BRAND_SENTIMENT = f"""
WITH {POSTS}
SELECT brand, {to_utc_sql("posted_at")}::DATE AS posted_on, count(*) AS n_docs,
       count(*) FILTER (score >= 0.5) AS n_positive,
       count(*) FILTER (n_hits = 0) AS n_without_hits, avg(score) AS mean_score
FROM scored WHERE text IS NOT NULL GROUP BY ALL"""

STREAM_COMMAND_INTENTS = f"""
WITH {COMMANDS}, {INTENTS}
SELECT date_trunc('hour', {to_utc_sql("said_at")}) AS hour_start,
       coalesce(top_intent, '') AS top_intent, count(*) AS n_commands, avg(score) AS mean_score
FROM interpreted GROUP BY 1, 2"""

STREAM_DEVICE_STATE = f"""
WITH {COMMANDS}, {INTENTS}, {MENTIONS}, {ACTIONS}
SELECT home_id, room, device, action AS state, utterance_id, said_at,
       count(*) OVER (PARTITION BY home_id, room, device) AS n_commands
FROM actions WHERE home_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY home_id, room, device ORDER BY said_at DESC, utterance_id DESC) = 1"""

STREAM_REPLY_ERRORS = f"""
WITH {REPLIES}
SELECT service, date_trunc('hour', {to_utc_sql("fetched_at")}) AS hour_start, count(*) AS n_replies,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'unrecognized') AS n_unrecognized,
       count(*) FILTER (status = 'invalid_input') AS n_invalid_input,
       count(*) FILTER (status = 'backend_error') AS n_backend_error
FROM routed GROUP BY ALL"""
