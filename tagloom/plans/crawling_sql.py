"""DuckDB SQL reference queries for `crawling` jobs that need no HTML parsing or network access."""

from tagloom.plans.shared_sql import LISTING_URL

_IS_NEWEST = "row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1"

FETCH_URLS = f"""
WITH newest AS (
    SELECT *, count(DISTINCT response_id) OVER (PARTITION BY url) AS n
    FROM http_responses QUALIFY {_IS_NEWEST}
)
SELECT listing_id, {LISTING_URL} AS request_url, status_code, octet_length(content) AS n_bytes,
       sha256(content) AS sha256, coalesce(n, 0) AS n_attempts,
       coalesce(status_code = 200, false) AS is_ok
FROM listing_paths LEFT JOIN newest ON url = {LISTING_URL}"""

KEEP_OK_RESPONSES = """
SELECT DISTINCT response_id, service, url, content_type, octet_length(content) AS n_bytes
FROM http_responses WHERE status_code = 200 AND content IS NOT NULL"""

LAND_MEDIA = f"""
WITH newest AS (
    SELECT url, CASE WHEN status_code = 200 THEN content END AS landed
    FROM http_responses WHERE service = 'media' QUALIFY {_IS_NEWEST}
)
SELECT url, split_part(split_part(split_part(url, '?', 1), '#', 1), '/', -1) AS name,
       CASE WHEN landed IS NULL THEN 'failed' ELSE 'landed' END AS status,
       octet_length(landed) AS n_bytes, sha256(landed) AS sha256
FROM newest"""
