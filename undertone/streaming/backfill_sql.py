"""DuckDB SQL reference queries for the exact streaming tables after all rows have arrived."""

from undertone.plans.classification_sql import SAVED_CLASSIFIER_SCORES
from undertone.plans.diagnostics_sql import MIXTURE_CTES
from undertone.plans.features_sql import TWEET_FEATURES
from undertone.plans.ingestion_sql import FILE_RECORDS
from undertone.plans.preparation_sql import PREPARE_POSTS, PREPARED_TWEETS

STREAM_TWEET_FILES = rf"""
WITH {FILE_RECORDS}
SELECT DISTINCT corpus, doc_id,
       CASE WHEN regexp_full_match(created_at, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                 AND created_at >= '0001'
            THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS created_at,
       tweet
FROM ingested WHERE tweet IS NOT NULL"""

STREAM_PREPARE_POSTS = PREPARE_POSTS

STREAM_SENTIMENT_HOURLY = f"""
WITH {PREPARED_TWEETS}
SELECT corpus, date_trunc('hour', created_at) AS hour_start,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       count(*) FILTER (sentiment = 'neutral') AS n_neutral,
       count(*) FILTER (sentiment = 'positive') AS n_positive
FROM scored JOIN (SELECT DISTINCT corpus, doc_id, created_at FROM tweets) USING (corpus, doc_id)
GROUP BY ALL"""

STREAM_TERM_STATISTICS = f"""
WITH {TWEET_FEATURES}
SELECT corpus, term, term_count, doc_freq, ln((n_texts + 1) / (doc_freq + 1)) AS idf
FROM terms JOIN (SELECT corpus, count(*) AS n_texts FROM prepared GROUP BY ALL) USING (corpus)"""

STREAM_CLASSIFY_POSTS = f"""
WITH {PREPARED_TWEETS}, to_score AS (SELECT DISTINCT corpus, doc_id, tokens FROM cleaned),
{SAVED_CLASSIFIER_SCORES}"""

STREAM_TOPIC_PREVALENCE = f"""
WITH {MIXTURE_CTES}
SELECT corpus, k, topic, n_posts, n_invalid, token_mass, share
FROM prevalence
JOIN (SELECT corpus, k, count(*) FILTER (NOT valid) AS n_invalid FROM mixtures GROUP BY ALL)
USING (corpus, k)"""
