"""DuckDB reference queries for scoring posts with the saved classifiers."""

from undertone.plans.preparation_sql import PREPARED_TWEETS

# Common table expressions and a query over a table `to_score(corpus, doc_id, tokens)`.
SAVED_CLASSIFIER_SCORES = """
inputs AS (
    SELECT corpus, doc_id, term_id, sum(idf) AS x
    FROM (SELECT corpus, doc_id, unnest(tokens) AS term FROM to_score)
    JOIN saved_terms USING (corpus, term) GROUP BY ALL
    UNION ALL
    SELECT corpus, doc_id, NULL, 1 FROM to_score
),
margins AS (
    SELECT i.corpus, doc_id,
           coalesce(sum(x * coefficient) FILTER (sentiment = 'negative'), 0) AS a,
           coalesce(sum(x * coefficient) FILTER (sentiment = 'neutral'), 0) AS b,
           coalesce(sum(x * coefficient) FILTER (sentiment = 'positive'), 0) AS c
    FROM inputs i LEFT JOIN saved_classifier s
      ON s.corpus = i.corpus AND s.term_id IS NOT DISTINCT FROM i.term_id
    GROUP BY ALL
),
scaled AS (
    SELECT *, greatest(a, b, c) AS best, exp(a - best) + exp(b - best) + exp(c - best) AS total
    FROM margins
)
SELECT corpus, doc_id, exp(a - best) / total AS p_negative, exp(b - best) / total AS p_neutral,
       exp(c - best) / total AS p_positive,
       CASE best WHEN a THEN 'negative' WHEN b THEN 'neutral' ELSE 'positive' END AS predicted
FROM scaled"""

APPLY_SAVED_CLASSIFIER = f"""
WITH {PREPARED_TWEETS}, to_score AS (SELECT * FROM prepared), {SAVED_CLASSIFIER_SCORES}"""
