"""DuckDB SQL reference queries for the exact profiling jobs."""

from undertone.plans.features_sql import TWEET_FEATURES

TAG_SENTIMENT = f"""
WITH {TWEET_FEATURES}
SELECT corpus, term AS tag, count(*) AS n_posts,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       count(*) FILTER (sentiment = 'neutral') AS n_neutral,
       count(*) FILTER (sentiment = 'positive') AS n_positive,
       (n_positive - n_negative) / n_posts AS net_sentiment
FROM bags JOIN labelled USING (corpus, doc_id)
WHERE term[1] IN ('#', '@') AND length(term) >= 2 GROUP BY corpus, term"""

CLASS_TOP_TERMS = f"""
WITH {TWEET_FEATURES},
class_counts AS (
    SELECT corpus, sentiment, term, sum(tf)::BIGINT AS class_count
    FROM bags JOIN labelled USING (corpus, doc_id) GROUP BY corpus, sentiment, term
),
by_class AS (
    SELECT class_counts.*, class_count * idf AS weight
    FROM class_counts JOIN vocabulary USING (corpus, term)
)
SELECT corpus, sentiment,
       row_number() OVER (PARTITION BY corpus, sentiment ORDER BY weight DESC, term)::INT AS rank,
       term, class_count, weight
FROM by_class QUALIFY rank <= 30"""
