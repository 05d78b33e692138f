"""DuckDB SQL equivalents of the evaluation jobs."""

_RUN = "corpus, feature_set, grid_point"

_SCORE_CTES = f"""
scores AS (
    SELECT DISTINCT *, list_position(probability, list_max(probability)) - 1 AS predicted_index
    FROM logged_scores
    WHERE sentiment_index IN (0, 1, 2) AND len(probability) = 3
      AND len(list_filter(probability, lambda p: NOT isnan(p))) = 3
),
class_f1 AS (
    SELECT {_RUN}, fold, count(*) FILTER (sentiment_index = class) AS n_true,
           2 * count(*) FILTER (sentiment_index = class AND predicted_index = class)
               / (n_true + count(*) FILTER (predicted_index = class)) AS f1
    FROM (SELECT *, unnest([0, 1, 2]) AS class FROM scores)
    GROUP BY {_RUN}, fold, class HAVING n_true > 0
),
fold_f1 AS (
    SELECT {_RUN}, fold, sum(n_true)::BIGINT AS n_posts, sum(n_true * f1) / sum(n_true) AS f1
    FROM class_f1 GROUP BY {_RUN}, fold
),
classes AS (SELECT {_RUN}, sentiment_index AS class, count(*) AS size FROM scores GROUP BY ALL),
class_pairs AS (
    SELECT {_RUN}, a.class AS class_a, b.class AS class_b, a.size AS n_a, b.size AS n_b
    FROM classes a JOIN classes b USING ({_RUN}) WHERE a.class <> b.class
),
contest AS (
    SELECT {_RUN}, class_a, class_b, n_a, n_b, sentiment_index = class_a AS is_a,
           probability[class_a + 1] AS score
    FROM class_pairs JOIN scores USING ({_RUN}) WHERE sentiment_index IN (class_a, class_b)
),
midranks AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank FROM contest
    WINDOW by_score AS (PARTITION BY {_RUN}, class_a, class_b ORDER BY score)
),
pair_auc AS (
    SELECT {_RUN}, class_a, class_b, n_a, n_b,
           (sum(midrank) FILTER (is_a) - n_a * (n_a + 1) / 2) / (n_a * n_b) AS auc
    FROM midranks GROUP BY {_RUN}, class_a, class_b, n_a, n_b
),
run_auc AS (
    SELECT {_RUN}, n_posts, avg(auc) AS auc
    FROM (SELECT {_RUN}, count(*) AS n_posts FROM scores GROUP BY ALL)
    LEFT JOIN pair_auc USING ({_RUN}) GROUP BY ALL
)"""

CONFUSION_MATRIX = f"""
WITH {_SCORE_CTES},
cells AS (
    SELECT *, unnest([0, 1, 2]) AS predicted_index
    FROM (SELECT *, unnest([0, 1, 2]) AS sentiment_index FROM (SELECT DISTINCT {_RUN} FROM scores))
)
SELECT *, n_posts / nullif(sum(n_posts) OVER (PARTITION BY {_RUN}, sentiment_index), 0)
          AS class_share
FROM (SELECT {_RUN}, sentiment_index, predicted_index, count(doc_id) AS n_posts
      FROM cells LEFT JOIN scores USING ({_RUN}, sentiment_index, predicted_index) GROUP BY ALL)"""

WEIGHTED_F1 = f"WITH {_SCORE_CTES} SELECT * FROM fold_f1"

SELECT_BEST_GRID_POINT = f"""
WITH {_SCORE_CTES},
means AS (
    SELECT {_RUN}, count(*)::INT AS n_folds, avg(f1) AS mean_f1,
           max(avg(f1)) OVER (PARTITION BY corpus, feature_set) - avg(f1) > 1e-12 AS beaten
    FROM fold_f1 GROUP BY {_RUN}
)
SELECT * EXCLUDE (beaten),
       row_number() OVER (PARTITION BY corpus, feature_set
                          ORDER BY beaten, grid_point) = 1 AS chosen
FROM means"""

MULTICLASS_AUC = f"WITH {_SCORE_CTES} SELECT * FROM run_auc"

PAIRWISE_AUC = f"WITH {_SCORE_CTES} SELECT * FROM pair_auc"

ROC_CURVES = f"""
WITH {_SCORE_CTES}
SELECT {_RUN}, class_a, class_b, threshold_pct,
       avg((score >= threshold_pct / 100)::INT) FILTER (is_a) AS true_positive_rate,
       avg((score >= threshold_pct / 100)::INT) FILTER (NOT is_a) AS false_positive_rate
FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM contest) GROUP BY ALL"""

PREDICTION_CHANGES = f"""
WITH {_SCORE_CTES},
outcomes AS (SELECT *, predicted_index = sentiment_index AS hit FROM scores)
SELECT corpus, grid_point,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_tfidf_right,
       count(*) FILTER (NOT a.hit AND b.hit) AS only_topics_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       count(*) FILTER (a.hit IS NULL OR b.hit IS NULL) AS n_unpaired
FROM (SELECT * FROM outcomes WHERE feature_set = 'tfidf') a
FULL JOIN (SELECT * FROM outcomes WHERE feature_set = 'topics') b USING (corpus, grid_point, doc_id)
GROUP BY ALL"""

PUBLISH_SCORES = f"""
WITH {_SCORE_CTES}
SELECT corpus, grid_point, a.auc AS auc_tfidf, b.auc AS auc_topics, b.auc - a.auc AS auc_delta
FROM (SELECT * FROM run_auc WHERE feature_set = 'tfidf') a
FULL JOIN (SELECT * FROM run_auc WHERE feature_set = 'topics') b USING (corpus, grid_point)"""
