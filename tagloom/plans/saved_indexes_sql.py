"""DuckDB SQL equivalents of the `saved_indexes` jobs, computed without an index."""

from tagloom.plans.searching_sql import ASKED_AND_PHOTOS, IS_HIT

_IS_LISTED = "place <= 10 * coalesce(pages, 100)::BIGINT"

SEARCH_SAVED_INDEX = f"""
WITH {ASKED_AND_PHOTOS},
found AS (
    SELECT query_id, image_id, url, popularity,
           unnest(CASE WHEN epoch(indexed_at) < epoch(DATE '2024-03-01') THEN [1, 2] ELSE [2] END)
           AS load_no
    FROM asked JOIN photos ON {IS_HIT}
),
hits AS (
    SELECT *, row_number() OVER (
        PARTITION BY query_id, load_no ORDER BY popularity DESC NULLS LAST, image_id) AS place
    FROM found
)
SELECT query_id, load_no, count(place) AS n_hits,
       coalesce(list(image_id ORDER BY place) FILTER ({_IS_LISTED}), []) AS image_ids,
       coalesce(list(url ORDER BY place) FILTER ({_IS_LISTED}), []) AS urls
FROM (SELECT query_id, pages, unnest([1, 2]) AS load_no FROM search_queries)
LEFT JOIN hits USING (query_id, load_no)
GROUP BY query_id, load_no"""

SEARCH_ROLLING_INDEX = f"""
WITH {ASKED_AND_PHOTOS},
hits AS (
    SELECT query_id, image_id, url, row_number() OVER (
        PARTITION BY query_id ORDER BY popularity DESC NULLS LAST, image_id) AS place
    FROM asked JOIN photos ON {IS_HIT}
    WHERE epoch(indexed_at) >= epoch(DATE '2024-02-01')
)
SELECT query_id, count(place) AS n_hits,
       coalesce(list(image_id ORDER BY place) FILTER ({_IS_LISTED}), []) AS image_ids,
       coalesce(list(url ORDER BY place) FILTER ({_IS_LISTED}), []) AS urls
FROM search_queries LEFT JOIN hits USING (query_id)
GROUP BY query_id"""
