"""DuckDB SQL equivalents of the `training_sets` jobs that need no HTML parsing."""

from tagloom.plans.searching_sql import HITS
from tagloom.plans.shared_sql import UPLOADED_CTE, to_utc_sql

SEARCH_TO_TRAINING_SET = f"""
WITH {HITS}, {UPLOADED_CTE}
SELECT DISTINCT w.project, w.rewritten AS url, w.tag_name, n.url IS NULL AS is_new
FROM winners w
LEFT JOIN named n ON n.project = w.project AND n.url = w.rewritten AND n.tag_name = w.tag_name"""

RESOLVE_TAGS = """
WITH listed AS (
    SELECT listing_id, project, tag_name, min(place) AS place
    FROM (SELECT *, unnest(tag_names) AS tag_name, generate_subscripts(tag_names, 1) AS place
          FROM listing_paths)
    WHERE tag_name IS NOT NULL GROUP BY ALL
),
ids AS (SELECT project, tag_name, min(tag_id) AS tag_id FROM project_tags GROUP BY ALL),
lists AS (
    SELECT listing_id, list(tag_id ORDER BY place) FILTER (tag_id IS NOT NULL) AS known,
           list(tag_name ORDER BY place) FILTER (tag_id IS NULL) AS unknown
    FROM listed LEFT JOIN ids USING (project, tag_name) GROUP BY ALL
)
SELECT listing_id, project, coalesce(known, []) AS tag_ids, coalesce(unknown, []) AS unknown_names,
       unknown IS NULL AS is_resolved
FROM listing_paths LEFT JOIN lists USING (listing_id)"""

_MONTH = f"date_trunc('month', {to_utc_sql('added_at')})::DATE"

WRITE_TRAINING_SET = f"""
WITH {UPLOADED_CTE},
offered AS (
    SELECT *, min(load_month) OVER (PARTITION BY project, url, tag_id) = load_month AS is_first
    FROM (SELECT DISTINCT project, url, tag_id, {_MONTH} AS load_month FROM uploaded)
),
loads AS (
    SELECT project, {_MONTH} AS load_month,
           count(DISTINCT upload_id) FILTER (upload_id NOT IN (SELECT upload_id FROM uploaded))
               AS n_rejected
    FROM training_images GROUP BY ALL
)
SELECT project, load_month, count(*) FILTER (is_first) AS n_added,
       count(*) FILTER (NOT is_first) AS n_skipped, n_rejected,
       (sum(n_added) OVER (PARTITION BY project ORDER BY load_month))::BIGINT AS n_stored
FROM loads LEFT JOIN offered USING (project, load_month)
GROUP BY project, load_month, n_rejected"""

HEAD_PER_LABEL = f"""
WITH {UPLOADED_CTE}
SELECT u.project, tag_id,
       row_number() OVER (PARTITION BY u.project, tag_id ORDER BY min(added_at), url)::INT AS pos,
       tag_name, url, {to_utc_sql("min(added_at)")} AS first_added_at
FROM uploaded u JOIN project_tags USING (tag_id)
GROUP BY u.project, tag_id, tag_name, url
QUALIFY pos <= 5"""

DEDUPE_URLS = """
SELECT project, url, first(tag_ids ORDER BY added_at DESC, upload_id DESC) AS last_tag_ids,
       list_sort(list_distinct(flatten(list(coalesce(tag_ids, []))))) AS all_tag_ids,
       count(DISTINCT upload_id) AS n_uploads
FROM training_images WHERE url IS NOT NULL GROUP BY ALL"""

TAG_OVERLAP = f"""
WITH {UPLOADED_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY project, tag_name) AS n FROM named)
SELECT project, a.tag_name AS tag_a, b.tag_name AS tag_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_shared
FROM sized a JOIN sized b USING (project, url) WHERE a.tag_name < b.tag_name GROUP BY ALL"""
