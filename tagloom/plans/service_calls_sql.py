"""DuckDB SQL reference implementations of the `service_calls` jobs with deterministic results."""

from tagloom.plans.shared_sql import LABEL_LINES_CTE

REPLIES = """
replies AS MATERIALIZED (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
    FROM (SELECT DISTINCT *, try(decode(content)) AS text FROM http_responses
          WHERE service NOT IN ('page', 'media'))
),
routed AS (
    SELECT response_id, service, fetched_at, CASE
        WHEN status_code IS DISTINCT FROM 200 THEN 'backend_error'
        WHEN body IS NULL THEN 'invalid_input'
        WHEN service = 'speech' AND (body ->> 'RecognitionStatus') IS DISTINCT FROM 'Success'
          OR service = 'intent' AND (body ->> '$.topScoringIntent.intent') IS NULL
        THEN 'unrecognized'
        ELSE 'ok' END AS status
    FROM replies
)"""


def _successful_responses_sql(service: str) -> str:
    return f"FROM replies WHERE service = '{service}' AND status_code = 200 AND body IS NOT NULL"


def _items(service: str, field: str) -> str:
    """Build a subquery that unnests a service's response array into ``item`` and ``pos``."""
    items = f"json_extract(body, '$.{field}[*]')"
    return f"""(
    SELECT response_id, iteration_id, unnest({items}) AS item,
           (generate_subscripts({items}, 1) - 1)::INT AS pos {_successful_responses_sql(service)})"""


BUILD_REQUEST_URLS = """
SELECT DISTINCT utterance_id, base || replace(text, ' ', '+') AS request_url,
       base || replace(replace(replace(url_encode(text), '%20', '+'), '%2A', '*'), '~', '%7E')
           AS encoded_url
FROM (SELECT *, 'https://api.hubvoice.example/intent?q=' AS base FROM utterances)"""

ROUTE_ERRORS = f"WITH {REPLIES} SELECT response_id, service, status FROM routed"

EXPLODE_URLS = f"""
WITH {REPLIES}
SELECT response_id, pos, item ->> 'contentUrl' AS url FROM {_items("search", "value")}"""

PARSE_KEY_PHRASE_REPLIES = f"""
WITH {REPLIES}
SELECT response_id, pos AS doc_pos,
       (generate_subscripts(item ->> '$.keyPhrases[*]', 1) - 1)::INT AS phrase_pos,
       item ->> 'id' AS doc_id, unnest(item ->> '$.keyPhrases[*]') AS phrase
FROM {_items("keyPhrases", "documents")}"""

SENTIMENT_LABEL = f"""
WITH {REPLIES}
SELECT response_id, pos AS doc_pos, item ->> 'id' AS doc_id, (item ->> 'score')::DOUBLE AS score,
       CASE WHEN score >= 0.5 THEN 'positive' WHEN score < 0.5 THEN 'negative' END AS sentiment,
       'Document:' || doc_id || ' = ' || sentiment AS line
FROM {_items("sentiment", "documents")}"""

PARSE_INTENT_REPLIES = f"""
WITH {REPLIES}
SELECT response_id, body ->> 'query' AS command,
       body ->> '$.topScoringIntent.intent' AS top_intent,
       (body ->> '$.topScoringIntent.score')::DOUBLE AS score
{_successful_responses_sql("intent")}"""

PARSE_SPEECH_REPLIES = f"""
WITH {REPLIES}
SELECT response_id,
       if((body ->> 'RecognitionStatus') = 'Success', 'ok', 'unrecognized') AS status,
       CASE WHEN status = 'ok' THEN body ->> 'DisplayText' END AS transcript
{_successful_responses_sql("speech")}"""

FORMAT_RESULTS = f"""
WITH {REPLIES}
SELECT response_id, pos, item ->> 'tagName' AS tag_name,
       (item ->> 'probability')::DOUBLE AS probability,
       tag_name || ': ' || printf('%.2f', round_even(probability * 100, 2)) || '%' AS line
FROM {_items("prediction", "predictions")}"""

_OUTPUTS = f"""
outputs AS (
    SELECT response_id, pos AS label_idx, label, (item ->> '$')::DOUBLE AS probability
    FROM {_items("edge", "loss")} i
    LEFT JOIN label_lines l ON l.iteration_id = i.iteration_id AND l.label_idx = i.pos
)"""

LABEL_SCORES = f"""
WITH {REPLIES}, {LABEL_LINES_CTE}, {_OUTPUTS}
SELECT response_id, label_idx, label, round_even(probability, 8) AS probability FROM outputs"""

TOP_LABEL = f"""
WITH {REPLIES}, {LABEL_LINES_CTE}, {_OUTPUTS},
best AS (
    SELECT * FROM outputs
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY probability DESC, label_idx) = 1
        AND bool_and(probability IS NOT NULL) OVER (PARTITION BY response_id)
)
SELECT * FROM (SELECT response_id {_successful_responses_sql("edge")}) LEFT JOIN best USING (response_id)"""
