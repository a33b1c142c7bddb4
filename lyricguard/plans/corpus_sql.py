"""Reference SQL (DuckDB dialect) for the corpus jobs, used to test them.

Each constant states in SQL what the matching job in ``corpus_jobs`` returns,
over the input tables registered as views under their own names.  The
regexes are the ones in ``lyricguard.functions.text``; RE2 reads them the
same way as Java.  DuckDB lower-cases the capital dotted I to a plain i,
where the JVM adds a combining dot, so the SQL spells that case out.
"""

from __future__ import annotations

from lyricguard.functions.text import (
    EDGE_WHITESPACE_PATTERN,
    NEGATIVE_SPELLINGS,
    POSITIVE_SPELLINGS,
    SYMBOL_PATTERN,
    TAG_PATTERN,
    URL_PATTERN,
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(values) -> str:
    return ", ".join(_q(v) for v in values)


def clean_sql(expr: str) -> str:
    """SQL for the cleaned form of ``expr``."""
    lowered = f"lower(replace(coalesce({expr}, ''), 'İ', 'i' || chr(775)))"
    tags = f"regexp_replace({lowered}, {_q(TAG_PATTERN)}, ' ', 'g')"
    urls = f"regexp_replace({tags}, {_q(URL_PATTERN)}, ' ', 'g')"
    symbols = f"regexp_replace({urls}, {_q(SYMBOL_PATTERN)}, ' ', 'g')"
    return f"trim({symbols})"


def label_sql(expr: str) -> str:
    """SQL for the normalised label of ``expr``."""
    s = f"lower(regexp_replace(CAST({expr} AS VARCHAR), {_q(EDGE_WHITESPACE_PATTERN)}, '', 'g'))"
    return (
        f"(CASE WHEN {s} IN ({_list(POSITIVE_SPELLINGS)}) THEN 1 "
        f"WHEN {s} IN ({_list(NEGATIVE_SPELLINGS)}) THEN 0 END)"
    )


def words_sql(expr: str) -> str:
    return f"len(string_split({expr}, ' '))"


def split_sql(expr: str, salt: str = "42") -> str:
    bucket = f"(('0x' || substr(md5({_q(salt + ':')} || {expr}), 1, 8))::BIGINT % 10000)"
    return f"(CASE WHEN {bucket} < 8000 THEN 'train' ELSE 'test' END)"


def corpus_ctes(where: str = "TRUE") -> str:
    """CTEs ``cand`` (cleaned, labelled rows) and ``corpus`` over songs_raw rows matching ``where``."""
    return f"""
cand AS (
    SELECT song_id, {label_sql('Explicit')} AS label, {clean_sql('text')} AS text
    FROM songs_raw
    WHERE text IS NOT NULL AND Explicit IS NOT NULL AND ({where})
),
corpus AS (
    SELECT min(song_id) AS song_id, text, arg_min(label, song_id) AS label, {split_sql('text')} AS split
    FROM cand
    WHERE label IS NOT NULL AND {words_sql('text')} >= 5
    GROUP BY text
)"""


PREPARE_CORPUS_SQL = f"""
WITH {corpus_ctes()}
SELECT song_id, text, label, split FROM corpus
"""

SPLIT_LABEL_COUNTS_SQL = f"""
WITH {corpus_ctes()}
SELECT split, label, count(*)::BIGINT AS n_docs FROM corpus GROUP BY split, label
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH {corpus_ctes()}
SELECT label, count(*)::BIGINT AS n_docs, count(*) / sum(count(*)) OVER () AS share
FROM corpus GROUP BY label ORDER BY label
"""

CORPUS_REJECTS_SQL = f"""
WITH {corpus_ctes()},
songs AS (SELECT DISTINCT song_id, text, Explicit FROM songs_raw)
SELECT s.song_id,
       CASE WHEN s.text IS NULL THEN 'null_text'
            WHEN s.Explicit IS NULL THEN 'null_label'
            WHEN {label_sql('s.Explicit')} IS NULL THEN 'unknown_label'
            WHEN {words_sql(clean_sql('s.text'))} < 5 THEN 'too_short'
            ELSE 'duplicate' END AS reason
FROM songs s
WHERE s.song_id NOT IN (SELECT song_id FROM corpus)
"""

LABEL_SPELLING_REPORT_SQL = f"""
SELECT Explicit AS explicit_raw, {label_sql('Explicit')} AS label, count(*)::BIGINT AS n_rows
FROM songs_raw GROUP BY Explicit
"""

DUPLICATE_LABEL_CONFLICTS_SQL = f"""
WITH {corpus_ctes()},
per_song AS (
    SELECT DISTINCT song_id, text, label FROM cand
    WHERE label IS NOT NULL AND {words_sql('text')} >= 5
)
SELECT text,
       count(*)::BIGINT AS n_songs,
       count(*) FILTER (WHERE label = 1)::BIGINT AS n_explicit,
       count(*) FILTER (WHERE label = 0)::BIGINT AS n_clean,
       min(song_id) AS kept_song_id,
       (count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0) AS conflict
FROM per_song GROUP BY text HAVING count(*) >= 2
"""

CLEAN_LYRICS_TEXT_SQL = f"""
SELECT DISTINCT song_id, {clean_sql('text')} AS clean_text FROM songs_raw
"""

NORMALIZE_EXPLICIT_LABEL_SQL = f"""
SELECT DISTINCT song_id, {label_sql('Explicit')} AS label FROM songs_raw
"""

RAW_ZONE_LANDING_SQL = """
SELECT song_id, artist, title, text, Explicit, genre, emotion, album, release_date, length,
       popularity, submitted_at, landed_at, source_file
FROM songs_raw
"""

_CUTOFF = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

CORPUS_MERGE_AFTER_CUTOFF_SQL = f"""
WITH {corpus_ctes()},
old_cand AS (
    SELECT song_id, {label_sql('Explicit')} AS label, {clean_sql('text')} AS text
    FROM songs_raw
    WHERE text IS NOT NULL AND Explicit IS NOT NULL AND landed_at < {_CUTOFF}
),
old_corpus AS (
    SELECT min(song_id) AS song_id, text, arg_min(label, song_id) AS label
    FROM old_cand WHERE label IS NOT NULL AND {words_sql('text')} >= 5 GROUP BY text
)
SELECT c.song_id, c.text, c.label, c.split,
       (o.song_id IS NULL OR o.song_id <> c.song_id OR o.label <> c.label) AS changed
FROM corpus c LEFT JOIN old_corpus o ON o.text = c.text
"""
