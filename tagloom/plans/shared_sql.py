"""Shared fragments for the ``*_sql`` modules, which reimplement jobs in DuckDB as a cross-check.

The queries expect a view named after each input table. They favour readability over performance.
"""

HOLDOUT_START = "TIMESTAMPTZ '2024-03-01 00:00:00+00'"
WHITESPACE_CHARS = r"\s\p{Z}\x0b\x{85}"


def words(text: str) -> str:
    return rf"list_transform(regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+'), lambda w: lower(w))"


def to_utc_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


LISTING_URL = "rtrim(base_url, '/') || '/' || ltrim(path, '/')"

UPLOADED_CTE = """
uploaded AS (
    SELECT DISTINCT upload_id, project, url, tag_id, added_at
    FROM (SELECT *, unnest(tag_ids) AS tag_id FROM training_images)
    WHERE url IS NOT NULL AND tag_id IS NOT NULL
),
named AS (
    SELECT DISTINCT u.project, u.url, t.tag_name FROM uploaded u JOIN project_tags t USING (tag_id)
)"""

LABEL_LINES_CTE = rf"""
label_lines AS (
    SELECT iteration_id, (generate_subscripts(lines, 1) - 1)::INT AS label_idx,
           regexp_replace(unnest(lines), '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') AS label
    FROM (
        SELECT iteration_id,
               regexp_extract_all(labels_txt, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS lines
        FROM model_iterations
    )
)"""

VALID_FEATURE_FILES_CTE = """
usable AS (
    SELECT file_id, project, url, features::DOUBLE[] AS features FROM image_files
    WHERE len(features) = 32 AND len(list_filter(features, lambda x: isfinite(x))) = 32
      AND len(list_filter(features, lambda x: x <> 0)) > 0
)"""
