"""DuckDB SQL reference queries for the deterministic jobs in `documents`."""

from tagloom.plans.shared_sql import WHITESPACE_CHARS

POSTS = rf"""
posts AS (
    SELECT DISTINCT doc_id, coalesce(language, 'en') AS language, text,
           coalesce(brand, '') AS brand, posted_at
    FROM text_docs
),
terms AS (
    SELECT language, lower(term) AS token, list(kind) AS kinds FROM lexicon GROUP BY ALL
),
tokens AS (
    SELECT doc_id, place, t.token, regexp_matches(t.token, '^[\p{{L}}\p{{N}}]') AS is_word,
           coalesce(kinds, []) AS kinds
    FROM (
        SELECT doc_id, language, lower(unnest(parts)) AS token,
               generate_subscripts(parts, 1) AS place
        FROM (SELECT *, regexp_extract_all(text, '[\p{{L}}\p{{N}}]+|[^{WHITESPACE_CHARS}]') AS parts
              FROM posts)
    ) t LEFT JOIN terms USING (language, token)
),
hit_counts AS (
    SELECT doc_id, count(*) FILTER (is_word AND 'positive' IN kinds) AS pos,
           count(*) FILTER (is_word AND 'negative' IN kinds) AS neg
    FROM posts LEFT JOIN tokens USING (doc_id) WHERE text IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT posts.*, (pos + neg)::INT AS n_hits, (pos + 1) / (n_hits + 2) AS score,
           CASE WHEN score >= 0.5 THEN 'positive' WHEN score < 0.5 THEN 'negative' END AS sentiment
    FROM posts LEFT JOIN hit_counts USING (doc_id)
)"""

_PHRASES = """
runs AS (
    SELECT doc_id, place, token,
           count(*) FILTER (NOT is_word OR 'stop' IN kinds)
               OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM tokens QUALIFY is_word AND 'stop' NOT IN kinds
),
word_scores AS (
    SELECT *, avg(run_length) OVER (PARTITION BY doc_id, token) AS word_score
    FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, run) AS run_length FROM runs)
),
phrases AS (
    SELECT doc_id,
           row_number() OVER (PARTITION BY doc_id ORDER BY round(min(total), 6) DESC, phrase)::INT
               AS rank,
           phrase, min(total) AS score
    FROM (SELECT doc_id, string_agg(token, ' ' ORDER BY place) AS phrase, sum(word_score) AS total
          FROM word_scores GROUP BY doc_id, run)
    GROUP BY doc_id, phrase QUALIFY rank <= 10
)"""

KEY_PHRASES = f"WITH {POSTS}, {_PHRASES} SELECT * FROM phrases"

SENTIMENT_SCORE = f"WITH {POSTS} SELECT doc_id, n_hits, score, sentiment FROM scored"

ENRICH_DOCUMENTS = f"""
WITH {POSTS}, {_PHRASES},
lists AS (SELECT doc_id, list(phrase ORDER BY rank) AS found FROM phrases GROUP BY ALL)
SELECT doc_id, language,
       CASE WHEN text IS NULL THEN 'invalid_input'
            WHEN doc_id IN (SELECT doc_id FROM tokens WHERE is_word)
             AND language IN (SELECT language FROM lexicon) THEN 'ok'
            ELSE 'unrecognized' END AS status,
       CASE WHEN text IS NOT NULL THEN coalesce(found, []) END AS phrases, score, sentiment
FROM scored LEFT JOIN lists USING (doc_id)"""

BRAND_PHRASE_SENTIMENT = f"""
WITH {POSTS}, {_PHRASES}
SELECT brand, row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, phrase)::INT AS rank,
       phrase, count(*) AS n_docs, count(*) FILTER (sentiment = 'positive') AS n_positive,
       avg(scored.score) AS mean_score
FROM phrases JOIN scored USING (doc_id) GROUP BY brand, phrase
QUALIFY row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, phrase) <= 10"""
