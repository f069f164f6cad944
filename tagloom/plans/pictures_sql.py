"""DuckDB SQL equivalents of the image jobs that need no decoding or model fitting."""

from tagloom.plans.shared_sql import (
    LABEL_LINES_CTE,
    UPLOADED_CTE,
    VALID_FEATURE_FILES_CTE,
    to_utc_sql,
)

MEDIA_MANIFEST = f"""
WITH files AS (
    SELECT store, file_id, path, regexp_replace(path, '/?[^/]*$', '') AS folder,
           octet_length(content) AS n_bytes,
           date_trunc('second', {to_utc_sql("modified_at")}) AS modified_at
    FROM (SELECT 'image' AS store, file_id, path, content, modified_at FROM image_files
          UNION ALL SELECT 'audio', clip_id, path, content, modified_at FROM audio_clips)
)
SELECT store, path, folder,
       row_number() OVER (PARTITION BY store, folder ORDER BY modified_at DESC, path, file_id)
           AS pos,
       n_bytes, modified_at
FROM files"""

PREPROCESS_GEOMETRY = """
WITH upright AS (
    SELECT image_id, if(orientation BETWEEN 5 AND 8, height, width)::BIGINT AS w,
           if(orientation BETWEEN 5 AND 8, width, height)::BIGINT AS h
    FROM image_index WHERE width > 0 AND height > 0
),
capped AS (
    SELECT image_id, greatest(1, 1600 * w // greatest(w, h, 1600))::INT AS capped_width,
           greatest(1, 1600 * h // greatest(w, h, 1600))::INT AS capped_height,
           least(capped_width, capped_height) AS side
    FROM upright
)
SELECT image_id, if(side IS NULL, 'invalid_input', 'ok') AS status, capped_width, capped_height,
       side, capped_width // 2 - side // 2 AS crop_x, capped_height // 2 - side // 2 AS crop_y
FROM image_index LEFT JOIN capped USING (image_id)"""

READ_LABELS = f"WITH {LABEL_LINES_CTE} SELECT * FROM label_lines"

CENTROID_TAGGER = f"""
WITH {UPLOADED_CTE}, {VALID_FEATURE_FILES_CTE},
means AS (
    SELECT project, tag_name, dimension, avg(x) AS mean
    FROM (SELECT project, tag_name, unnest(features) AS x,
                 generate_subscripts(features, 1) AS dimension
          FROM usable JOIN named USING (project, url))
    GROUP BY ALL
),
centroids AS (
    SELECT project, tag_name, list(mean ORDER BY dimension) AS centroid FROM means GROUP BY ALL
)
SELECT file_id, project, tag_name, list_distance(features, centroid) AS distance
FROM usable JOIN centroids USING (project)
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY round(distance, 9), tag_name) = 1"""

SIMILAR_IMAGES = f"""
WITH {VALID_FEATURE_FILES_CTE},
pairs AS (
    SELECT p.file_id, c.file_id AS match_id, c.url AS match_url,
           list_cosine_similarity(p.features, c.features) AS cosine
    FROM usable p JOIN usable c ON p.url IS NULL AND c.url IS NOT NULL
)
SELECT file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY round(cosine, 9) DESC, match_id)::INT
           AS rank,
       match_id, match_url, cosine
FROM pairs QUALIFY rank <= 10"""

SIMILAR_EMBEDDINGS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
pairs AS (
    SELECT a.vec_id, b.vec_id AS match_id, list_cosine_similarity(a.v, b.v) AS cosine
    FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
)
SELECT vec_id,
       row_number() OVER (PARTITION BY vec_id ORDER BY round(cosine, 9) DESC, match_id)::INT
           AS rank,
       match_id, cosine
FROM pairs QUALIFY rank <= 5"""
