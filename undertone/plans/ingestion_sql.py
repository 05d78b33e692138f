"""DuckDB SQL equivalents of the CSV ingestion jobs."""

from undertone.plans.features_sql import FEATURE_CTES, INVERSE_DOC_FREQUENCY
from undertone.plans.preparation_sql import PREPARATION_CTES, PREPARE_POSTS

FILE_RECORDS = r"""
lines AS (
    SELECT file_id, corpus,
           unnest(regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS line
    FROM tweet_files
),
records AS (
    SELECT file_id, corpus,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda f: nullif(
                   CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS field,
           coalesce(regexp_full_match(field[1], '[0-9]{1,18}'), false) AS usable
    FROM lines
),
ingested AS (
    SELECT file_id, corpus, try_cast(field[1] AS BIGINT) AS doc_id, field[2] AS tweet_id,
           field[3] AS user_id, field[4] AS created_at, field[5] AS tweet, field[6] AS likes,
           field[7] AS retweet_count, field[8] AS app, field[9] AS user_location,
           field[10] AS collected_at
    FROM records WHERE usable
)"""

PREPARED_FILES = f"""{FILE_RECORDS},
posts AS (SELECT corpus, doc_id, tweet AS text FROM ingested), {PREPARATION_CTES}"""

INGEST_TWEET_FILES = f"WITH {FILE_RECORDS} SELECT * FROM ingested"

AUDIT_TWEET_FILES = f"""
WITH {FILE_RECORDS}
SELECT file_id, corpus, count(field) AS n_records,
       count(field) FILTER (NOT usable) AS n_bad_id,
       count(field) FILTER (field[5] IS NULL) AS n_no_text,
       count(field) FILTER (contains(field[5], chr(10))) AS n_multiline
FROM tweet_files LEFT JOIN records USING (file_id, corpus) GROUP BY ALL"""

FILES_TO_TFIDF = f"""
WITH {PREPARED_FILES}, {FEATURE_CTES}
SELECT corpus, doc_id, term_id, term, sentiment, tf, tfidf
FROM weighted JOIN labelled USING (corpus, doc_id)"""

VECTORIZE_NEW_POSTS = f"""
WITH model AS ({INVERSE_DOC_FREQUENCY}),
new_posts AS (WITH {PREPARED_FILES} SELECT DISTINCT corpus, doc_id, tokens FROM cleaned),
new_terms AS (
    SELECT corpus, doc_id, term, count(*)::INT AS tf
    FROM (SELECT corpus, doc_id, unnest(tokens) AS term FROM new_posts) GROUP BY ALL
)
SELECT corpus, doc_id, term, term_id, tf, tf * idf AS tfidf
FROM new_terms LEFT JOIN model USING (corpus, term)"""

MERGE_NEW_POSTS = f"""
WITH stored AS ({PREPARE_POSTS}),
new_posts AS (WITH {PREPARED_FILES} SELECT * FROM labelled)
SELECT corpus, clean_text, least(s.doc_id, n.doc_id) AS doc_id,
       CASE WHEN s.doc_id IS NULL OR n.doc_id < s.doc_id THEN n.sentiment ELSE s.sentiment END
           AS sentiment,
       coalesce(s.doc_length, n.doc_length) AS doc_length,
       CASE WHEN s.doc_id IS NULL THEN 'inserted' WHEN n.doc_id < s.doc_id THEN 'replaced'
            ELSE 'kept' END AS merge_action
FROM stored s FULL JOIN new_posts n USING (corpus, clean_text)"""
