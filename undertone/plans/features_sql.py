"""DuckDB SQL equivalents of the feature jobs."""

from undertone.plans.preparation_sql import PREPARED_TWEETS

# Common table expressions over the table `prepared`.
FEATURE_CTES = """
bags AS (
    SELECT corpus, doc_id, term, count(*)::INT AS tf
    FROM (SELECT corpus, doc_id, unnest(tokens) AS term FROM prepared) GROUP BY ALL
),
terms AS (
    SELECT corpus, term, sum(tf)::BIGINT AS term_count, count(*) AS doc_freq,
           row_number() OVER (PARTITION BY corpus ORDER BY sum(tf) DESC, term)::INT AS rank,
           sum(sum(tf)) OVER (PARTITION BY corpus) AS n_tokens
    FROM bags GROUP BY corpus, term
),
vocabulary AS (
    SELECT corpus, rank - 1 AS term_id, term, term_count, n_posts, doc_freq,
           ln((n_posts + 1) / (doc_freq + 1)) AS idf
    FROM terms JOIN (SELECT corpus, count(*) AS n_posts FROM prepared GROUP BY ALL) USING (corpus)
    WHERE rank <= 262144
),
weighted AS (
    SELECT corpus, doc_id, term_id, term, tf, tf * idf AS tfidf
    FROM bags JOIN vocabulary USING (corpus, term)
),
vectors AS (
    SELECT corpus, doc_id,
           (SELECT count(*) FROM vocabulary WHERE corpus = p.corpus)::INT AS vector_size,
           coalesce(list(term_id ORDER BY term_id) FILTER (tf > 0), []) AS term_ids,
           coalesce(list(tf ORDER BY term_id) FILTER (tf > 0), []) AS counts,
           coalesce(list(tfidf ORDER BY term_id) FILTER (tf > 0), []) AS weights
    FROM prepared p LEFT JOIN weighted USING (corpus, doc_id) GROUP BY corpus, doc_id
)"""

TWEET_FEATURES = f"{PREPARED_TWEETS}, {FEATURE_CTES}"

_LOGGED_MIXTURES_CTE = "logged AS (SELECT DISTINCT corpus, doc_id, k, mixture FROM logged_mixtures WHERE k = 15)"

TERM_FREQUENCIES = f"WITH {TWEET_FEATURES} SELECT corpus, term, term_count FROM terms"

TOP_CORPUS_TERMS = f"""
WITH {TWEET_FEATURES}
SELECT corpus, rank, term, term_count, term_count / n_tokens AS share FROM terms WHERE rank <= 30"""

BUILD_VOCABULARY = (
    f"WITH {TWEET_FEATURES} SELECT corpus, term_id, term, term_count FROM vocabulary"
)

INVERSE_DOC_FREQUENCY = (
    f"WITH {TWEET_FEATURES} SELECT * EXCLUDE (term_count) FROM vocabulary"
)

COUNT_VECTORS = f"WITH {TWEET_FEATURES} SELECT * EXCLUDE (weights) FROM vectors"

TFIDF_WEIGHTS = f"WITH {TWEET_FEATURES} SELECT * EXCLUDE (term) FROM weighted"

ATTACH_FEATURES = f"""
WITH {TWEET_FEATURES}
SELECT corpus, doc_id, sentiment, vector_size, term_ids, weights
FROM labelled JOIN vectors USING (corpus, doc_id)"""

ALIGN_TERM_COUNTS = f"""
WITH {TWEET_FEATURES}
SELECT corpus, term_id, term, coalesce(term_count, 0) AS term_count,
       coalesce(term_count, 0) / (SELECT sum(tf) FROM bags WHERE corpus = s.corpus) AS token_share
FROM saved_terms s LEFT JOIN terms USING (corpus, term)"""

INDEX_LABELS = f"""
WITH {PREPARED_TWEETS}
SELECT corpus, doc_id, sentiment,
       dense_rank() OVER (PARTITION BY corpus ORDER BY class_size DESC, sentiment)::INT - 1
           AS sentiment_index,
       class_size
FROM (SELECT *, count(*) OVER (PARTITION BY corpus, sentiment) AS class_size FROM labelled)"""

SPLIT_POSTS = f"""
WITH {PREPARED_TWEETS}
SELECT corpus, doc_id,
       CASE WHEN ('0x' || md5('1:' || doc_id)[:8])::BIGINT < 0.8 * 4294967296
            THEN 'train' ELSE 'validation' END AS split,
       CASE WHEN split = 'train' THEN (('0x' || md5('1f:' || doc_id)[:8])::BIGINT % 10)::INT END
           AS fold
FROM prepared"""

VALUE_JOIN_FANOUT = f"""
WITH {TWEET_FEATURES},
token_lists AS (
    SELECT corpus, term_ids, counts, min(doc_id) AS doc_id, count(*) AS copies
    FROM vectors JOIN prepared USING (corpus, doc_id) GROUP BY corpus, term_ids, counts, tokens
)
SELECT corpus, min(doc_id) AS doc_id, sum(copies)::BIGINT AS n_posts, count(*) AS n_token_lists,
       (sum(copies) * sum(copies * copies))::DECIMAL(38, 0) AS joined_rows
FROM token_lists GROUP BY corpus, term_ids, counts HAVING n_posts > 1"""

ATTACH_TOPICS = f"""
WITH {PREPARED_TWEETS}, {_LOGGED_MIXTURES_CTE}
SELECT corpus, doc_id,
       CASE WHEN k IS NULL THEN 'posts' WHEN sentiment IS NULL THEN 'mixtures' ELSE 'both' END
           AS found_in,
       sentiment, doc_length, mixture
FROM labelled FULL JOIN logged USING (corpus, doc_id)"""

ASSEMBLE_FEATURES = f"""
WITH {TWEET_FEATURES}, {_LOGGED_MIXTURES_CTE},
usable AS (
    SELECT corpus, doc_id, vector_size, mixture FROM vectors JOIN logged USING (corpus, doc_id)
    WHERE len(mixture) = 15 AND len(list_filter(mixture, lambda x: NOT isnan(x))) = 15
),
slots AS (
    SELECT corpus, doc_id, term_id AS slot, tfidf AS weight, vector_size
    FROM weighted JOIN usable USING (corpus, doc_id)
    UNION ALL
    SELECT corpus, doc_id, vector_size + unnest(range(15)), unnest(mixture), vector_size FROM usable
)
SELECT corpus, doc_id, slot::INT AS slot, weight, vector_size + 15 AS vector_size
FROM slots WHERE weight <> 0"""
