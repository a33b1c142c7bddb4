"""Reference SQL (DuckDB dialect) for the sampling, feature and encoder jobs."""

from __future__ import annotations

from lyricguard.plans.corpus_sql import corpus_ctes

# Spark MLlib's default English stop-word list (181 words), in its own order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers "
    "herself it its itself they them their theirs themselves what which who whom this that these those am is are "
    "was were be been being have has had having do does did doing a an the and but if or because as until while "
    "of at by for with about against between into through during before after above below to from up down in out "
    "on off over under again further then once here there when where why how all any both each few more most "
    "other some such no nor not only own same so than too very s t can will just don should now i'll you'll "
    "he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've "
    "we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't "
    "shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's what's when's "
    "where's who's why's would"
).split()

_STOP = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def _u32(salt: str, expr: str) -> str:
    return f"(('0x' || substr(md5('{salt}:' || CAST({expr} AS VARCHAR)), 1, 8))::BIGINT)"


TOKENS_CTE = f"""
{corpus_ctes()},
tok AS (
    SELECT song_id, split, label, string_split(lower(text), ' ') AS words FROM corpus
),
f AS (
    SELECT song_id, split, label, words, list_filter(words, lambda w: NOT list_contains({_STOP}, w)) AS filtered_words
    FROM tok
)"""

STRATIFIED_TRAIN_SAMPLE_SQL = f"""
WITH {corpus_ctes()}
SELECT song_id, text, label FROM corpus
WHERE split = 'train' AND {_u32('sample-42', 'song_id')} / 4294967296.0 < 0.0252
"""

SAMPLE_TO_TARGET_SQL = f"""
WITH {corpus_ctes()},
n AS (SELECT count(*) AS n FROM corpus)
SELECT song_id, text, label, split FROM corpus, n
WHERE n.n <= 100000 OR {_u32('sample-42', 'song_id')} / 4294967296.0 < 100000.0 / n.n
"""

LIMIT_FOR_INFERENCE_SQL = f"""
WITH {corpus_ctes()}
SELECT song_id, text, label FROM corpus WHERE split = 'test' ORDER BY song_id LIMIT 1000
"""

SPLIT_INFERENCE_BATCHES_SQL = f"""
WITH {corpus_ctes()}
SELECT song_id, text, label, ({_u32('batch', 'song_id')} % 4)::INTEGER AS batch FROM corpus WHERE split = 'test'
"""

TOKENIZE_AND_FILTER_STOPWORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT song_id, words, filtered_words FROM f
"""

_TERM_IDF_CTES = f"""
{TOKENS_CTE},
n AS (SELECT count(*) AS n FROM f WHERE split = 'train'),
terms AS (SELECT DISTINCT song_id, term FROM (SELECT song_id, unnest(filtered_words) AS term FROM f WHERE split = 'train')),
idf AS (
    SELECT term, count(*)::BIGINT AS doc_freq,
           CASE WHEN count(*) >= 5 THEN ln((n.n + 1.0) / (count(*) + 1.0)) ELSE 0.0 END AS idf
    FROM terms, n GROUP BY term, n.n
)"""

TERM_IDF_SQL = f"""
WITH {_TERM_IDF_CTES}
SELECT term, doc_freq, idf FROM idf
"""

TFIDF_DOCUMENT_WEIGHTS_SQL = f"""
WITH {_TERM_IDF_CTES},
tf AS (
    SELECT song_id, term, count(*)::BIGINT AS tf
    FROM (SELECT song_id, unnest(filtered_words) AS term FROM f) GROUP BY song_id, term
)
SELECT tf.song_id, tf.term, tf.tf, tf.tf * coalesce(idf.idf, 0.0) AS weight
FROM tf LEFT JOIN idf USING (term)
"""

WORD2VEC_VOCABULARY_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*)::BIGINT AS n_occurrences
FROM (SELECT unnest(filtered_words) AS word FROM f WHERE split = 'train')
GROUP BY word HAVING count(*) >= 10
"""

ENCODER_ROWS_CTE = """
eo AS (
    SELECT DISTINCT ON (song_id, encoder, encoded_at) song_id, encoder, encoded_at, annotations
    FROM encoder_outputs
)"""

MEAN_POOL_TOKEN_EMBEDDINGS_SQL = f"""
WITH {ENCODER_ROWS_CTE},
tb AS (
    SELECT song_id, encoded_at, annotations,
           list_transform(annotations, lambda a: coalesce(len(a.embeddings), -1)) AS lens
    FROM eo WHERE encoder = 'token_bert'
),
ok AS (
    SELECT *, (annotations IS NOT NULL AND len(annotations) > 0 AND len(list_distinct(lens)) = 1
               AND lens[1] > 0 AND NOT list_contains(lens, -1)) AS good
    FROM tb
)
SELECT song_id, encoded_at,
       CASE WHEN good THEN lens[1] END::INTEGER AS dim,
       CASE WHEN good THEN list_transform(range(1, lens[1] + 1),
            lambda i: (list_sum(list_transform(annotations, lambda a: a.embeddings[i]::DOUBLE)) / len(annotations))::FLOAT)
       END AS pooled
FROM ok
"""

EXTRACT_SENTENCE_EMBEDDINGS_SQL = f"""
WITH {ENCODER_ROWS_CTE}
SELECT song_id, encoder, encoded_at, annotations[1].embeddings AS embedding
FROM eo
WHERE encoder IN ('sentence_use', 'sentence_bert') AND len(annotations[1].embeddings) = 512
"""

EMBEDDING_QUALITY_AUDIT_SQL = f"""
WITH {ENCODER_ROWS_CTE},
s AS (
    SELECT encoder,
           CASE WHEN annotations IS NULL THEN 'null'
                WHEN len(annotations) = 0 THEN 'empty'
                WHEN len(list_filter(annotations, lambda a: a.embeddings IS NULL OR len(a.embeddings) <> 512)) > 0 THEN 'bad_length'
                WHEN len(list_filter(annotations, lambda a: len(list_filter(a.embeddings, lambda x: isnan(x))) > 0)) > 0 THEN 'nan'
                ELSE 'valid' END AS status
    FROM eo
)
SELECT encoder, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE status = 'null')::BIGINT AS n_null,
       count(*) FILTER (WHERE status = 'empty')::BIGINT AS n_empty,
       count(*) FILTER (WHERE status = 'bad_length')::BIGINT AS n_bad_length,
       count(*) FILTER (WHERE status = 'nan')::BIGINT AS n_nan,
       count(*) FILTER (WHERE status = 'valid')::BIGINT AS n_valid
FROM s GROUP BY encoder
"""

EMBEDDING_COVERAGE_SQL = f"""
WITH {corpus_ctes()},
usable AS (
    SELECT DISTINCT song_id, encoder FROM encoder_outputs
    WHERE (encoder IN ('sentence_use', 'sentence_bert') AND len(annotations[1].embeddings) = 512)
       OR (encoder = 'token_bert' AND len(annotations) > 0
           AND len(list_filter(annotations, lambda a: a.embeddings IS NULL OR len(a.embeddings) <> 512)) = 0)
),
grid AS (
    SELECT e.encoder, s.split, l.label
    FROM (VALUES ('sentence_use'), ('sentence_bert'), ('token_bert')) e(encoder),
         (VALUES ('train'), ('test')) s(split),
         (VALUES (0), (1)) l(label)
)
SELECT g.encoder, g.split, g.label,
       (SELECT count(*) FROM corpus c WHERE c.split = g.split AND c.label = g.label)::BIGINT AS n_docs,
       (SELECT count(*) FROM corpus c JOIN usable u ON u.song_id = c.song_id
        WHERE u.encoder = g.encoder AND c.split = g.split AND c.label = g.label)::BIGINT AS n_with_vector
FROM grid g
"""

EXPLICIT_WORD_ASSOCIATION_SQL = f"""
WITH {corpus_ctes()},
w AS (SELECT song_id, label, unnest(string_split(text, ' ')) AS word FROM corpus),
per_word AS (
    SELECT word, count(DISTINCT song_id) FILTER (WHERE label = 1) AS n_explicit,
           count(DISTINCT song_id) FILTER (WHERE label = 0) AS n_clean, count(*) AS n_occurrences
    FROM w GROUP BY word
)
SELECT word, n_explicit, n_clean, n_occurrences, n_explicit / (n_explicit + n_clean) AS explicit_share,
       n_explicit / (n_explicit + n_clean) / nullif((SELECT avg(label) FROM corpus), 0) AS lift
FROM per_word
"""
