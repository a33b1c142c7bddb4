"""Reference SQL (DuckDB dialect) for the review jobs, used to test them."""

from __future__ import annotations

from lyricguard.plans.corpus_sql import label_sql
from lyricguard.plans.evaluation_sql import BATCHED_DECISION_WRITES_SQL

LABEL_REVIEW_QUEUE_SQL = f"""
WITH decided AS ({BATCHED_DECISION_WRITES_SQL}),
usable AS (SELECT DISTINCT model, song_id, scored_at FROM classifier_outputs WHERE len(annotations) > 0),
votes AS (
    SELECT song_id, prediction FROM (SELECT DISTINCT run_id, song_id, prediction FROM run_predictions)
    UNION ALL
    SELECT song_id, prediction FROM decided SEMI JOIN usable USING (model, song_id, scored_at)
),
songs AS (SELECT DISTINCT song_id, artist, title, {label_sql('Explicit')} AS label FROM songs_raw)
SELECT song_id, artist, title, label, count(*) AS n_votes,
       count(*) FILTER (WHERE (prediction = 1.0) <> (label = 1)) AS n_against
FROM songs JOIN votes USING (song_id)
WHERE label IS NOT NULL
GROUP BY ALL
HAVING 2 * n_against > n_votes
"""

MODEL_ERRORS_BY_GENRE_SQL = r"""
WITH parts AS (
    SELECT DISTINCT song_id, lower(regexp_replace(part, '^\s+|\s+$', '', 'g')) AS genre
    FROM (SELECT song_id, unnest(string_split(genre, ',')) AS part FROM songs_raw)
),
named AS (SELECT * FROM parts WHERE genre <> ''),
rows AS (
    SELECT run_id, model, coalesce(genre, '') AS genre, label IS NOT DISTINCT FROM 1 AS explicit, prediction = 1.0 AS flagged
    FROM (SELECT DISTINCT run_id, model, song_id, label, prediction FROM run_predictions) LEFT JOIN named USING (song_id)
)
SELECT run_id, model, genre,
       count(*) FILTER (WHERE explicit) AS n_explicit,
       count(*) FILTER (WHERE NOT explicit) AS n_clean,
       count(*) FILTER (WHERE explicit AND NOT flagged) AS n_missed,
       count(*) FILTER (WHERE NOT explicit AND flagged) AS n_wrongly_flagged,
       n_missed / nullif(n_explicit, 0) AS missed_share,
       n_wrongly_flagged / nullif(n_clean, 0) AS wrongly_flagged_share
FROM rows GROUP BY ALL
"""
