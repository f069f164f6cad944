"""DuckDB SQL equivalents of the `searching` jobs."""

from tagloom.plans.shared_sql import WHITESPACE_CHARS, words

_SITE = f"'(?i)^[{WHITESPACE_CHARS}]*site:([^{WHITESPACE_CHARS}]+)'"
_ON_SITE = "(lower(host) = site OR ends_with(lower(host), '.' || site))"

ASKED_AND_PHOTOS = f"""
asked AS (
    SELECT *, lower(regexp_extract(query, {_SITE}, 1)) AS site,
           {words(f"regexp_replace(query, {_SITE}, '')")} AS terms
    FROM search_queries
),
photos AS MATERIALIZED (
    SELECT *, {words("title")} AS title_words FROM image_index WHERE image_type = 'photo'
)"""

IS_HIT = (
    f"len(terms) > 0 AND (site = '' OR {_ON_SITE}) AND list_has_all(title_words, terms)"
)

HITS = f"""
{ASKED_AND_PHOTOS},
hits AS (
    SELECT asked.*, image_id, url,
           row_number() OVER (
               PARTITION BY query_id ORDER BY popularity DESC NULLS LAST, image_id) AS place
    FROM asked JOIN photos ON {IS_HIT}
    QUALIFY place <= 10 * coalesce(pages, 100)
),
labelled AS (
    SELECT *, row_number() OVER (
        PARTITION BY project, tag_name ORDER BY (place - 1) // 10, query_id, place)::INT AS pos,
        CASE WHEN shop_domain <> '' AND asset_domain <> ''
             THEN replace(url, shop_domain, asset_domain) ELSE url END AS rewritten
    FROM hits
    QUALIFY pos <= 200 AND url IS NOT NULL
),
winners AS (
    SELECT * FROM labelled QUALIFY query_id = max(query_id) OVER (PARTITION BY project, url)
)"""

REQUEST_GRID = """
SELECT query_id, query, unnest(range(0, 10 * coalesce(pages, 100), 10)) AS page_offset
FROM search_queries"""

FILTER_SITE_AND_TYPE = f"""
SELECT site, image_id, host, url
FROM (SELECT DISTINCT lower(regexp_extract(query, {_SITE}, 1)) AS site FROM search_queries)
JOIN image_index ON {_ON_SITE}
WHERE site <> '' AND image_type = 'photo'"""

PAGED_SEARCH = f"""
WITH {HITS}
SELECT g.query_id, page_offset,
       coalesce(list(image_id ORDER BY place) FILTER (place IS NOT NULL), []) AS image_ids,
       coalesce(list(url ORDER BY place) FILTER (place IS NOT NULL), []) AS urls
FROM ({REQUEST_GRID}) g
LEFT JOIN hits h ON h.query_id = g.query_id AND (place - 1) // 10 * 10 = page_offset
GROUP BY ALL"""

LABELLED_SEARCH_URLS = f"""
WITH {HITS} SELECT project, tag_name, pos, query_id, image_id, url FROM labelled"""

REWRITE_URLS = f"""
WITH {HITS} SELECT project, tag_name, pos, url AS found_url, rewritten AS url FROM labelled"""

_SAME_TAG = "WHERE project = t.project AND tag_name = t.tag_name"

COUNT_EXAMPLES = f"""
WITH {HITS}
SELECT project, tag_name,
       (SELECT count(*) FROM hits {_SAME_TAG}) AS n_hits,
       (SELECT least(count(*), 200) FROM hits {_SAME_TAG}) AS n_capped,
       (SELECT count(*) FROM labelled {_SAME_TAG}) AS n_labelled,
       (SELECT count(DISTINCT url) FROM winners {_SAME_TAG}) AS n_examples
FROM (SELECT DISTINCT project, tag_name FROM search_queries) t"""

CURATION_STAGE_CHAIN = f"""
WITH {HITS}
SELECT project, rewritten AS url, list_sort(list(DISTINCT tag_name)) AS tag_names,
       count(DISTINCT tag_name)::INT AS n_tags
FROM labelled GROUP BY project, rewritten"""
