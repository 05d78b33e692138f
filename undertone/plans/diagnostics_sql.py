"""DuckDB SQL equivalents of the diagnostic jobs."""

from undertone.plans.features_sql import TWEET_FEATURES
from undertone.plans.preparation_sql import PREPARED_TWEETS

MIXTURE_CTES = """
mixtures AS (
    SELECT DISTINCT corpus, k, doc_id, logged_length, mixture,
           coalesce(len(mixture) = k AND len(list_filter(mixture, lambda x: NOT isnan(x))) = k
                    AND abs(list_sum(mixture) - 1) <= 1e-9, false) AS valid
    FROM logged_mixtures
),
shares AS (
    SELECT corpus, k, doc_id, logged_length,
           unnest(range(k))::INT AS topic, unnest(mixture) AS share
    FROM mixtures WHERE valid
),
prevalence AS (
    SELECT *, token_mass / nullif(sum(token_mass) OVER (PARTITION BY corpus, k), 0) AS share
    FROM (SELECT corpus, k, topic, count(*) AS n_posts, sum(share * logged_length) AS token_mass
          FROM shares GROUP BY ALL)
)"""

_TOPIC_CTES = """
phi AS (
    SELECT corpus, k, topic, term_id, term, weight, weight / sum(weight) OVER one_topic AS prob,
           row_number() OVER (one_topic ORDER BY weight DESC, term_id)::INT AS rank
    FROM (SELECT corpus, k, term_id, unnest(range(k))::INT AS topic, unnest(weights) AS weight
          FROM saved_topics)
    LEFT JOIN saved_terms USING (corpus, term_id)
    WINDOW one_topic AS (PARTITION BY corpus, k, topic)
),
distances AS (
    SELECT corpus, k, a.topic AS topic_a, b.topic AS topic_b,
           sum(a.prob * ln(2 * a.prob / (a.prob + b.prob))
               + b.prob * ln(2 * b.prob / (a.prob + b.prob))) / 2 AS jsd
    FROM phi a JOIN phi b USING (corpus, k, term_id) WHERE a.topic < b.topic GROUP BY ALL
)"""

_MEASURE_CTES = f"""{MIXTURE_CTES}, {_TOPIC_CTES},
joint AS (
    SELECT phi.*, share AS topic_share, token_mass * prob AS est_count, ln(prob) AS log_prob,
           sum(share * prob ORDER BY topic) OVER (PARTITION BY corpus, k, term_id) AS term_prob
    FROM phi JOIN prevalence USING (corpus, k, topic) WHERE share IS NOT NULL
),
measures AS (
    SELECT *, ln(prob / term_prob) AS log_lift,
           sum(topic_share * prob * ln(prob / term_prob) ORDER BY topic)
               OVER (PARTITION BY corpus, k, term_id) AS saliency
    FROM joint
)"""

VALID_MIXTURES = (
    f"WITH {MIXTURE_CTES} SELECT * EXCLUDE (valid) FROM mixtures WHERE valid"
)

TOPIC_PREVALENCE = f"WITH {MIXTURE_CTES} SELECT * FROM prevalence"

TOPIC_TERM_PROBABILITIES = f"WITH {_TOPIC_CTES} SELECT * EXCLUDE (rank) FROM phi"

TOP_TOPIC_TERMS = f"""
WITH {_TOPIC_CTES} SELECT corpus, k, topic, rank, term_id, term, prob FROM phi WHERE rank <= 30"""

TERM_RELEVANCE = f"""
WITH {_MEASURE_CTES},
blended AS (
    SELECT *, lambda_pct / 100 * log_prob + (1 - lambda_pct / 100) * log_lift AS relevance
    FROM (SELECT *, unnest(range(0, 101, 10))::INT AS lambda_pct FROM measures)
),
ranked AS (
    SELECT corpus, k, topic, lambda_pct,
           row_number() OVER (PARTITION BY corpus, k, topic, lambda_pct
                              ORDER BY relevance DESC, term_id)::INT AS rank,
           term_id, term, log_prob, log_lift, relevance
    FROM blended
)
SELECT * FROM ranked WHERE rank <= 30"""

TERM_SALIENCY = f"""
WITH {_MEASURE_CTES},
ranked AS (
    SELECT corpus, k,
           row_number() OVER (PARTITION BY corpus, k ORDER BY saliency DESC, term_id)::INT AS rank,
           term_id, term, saliency
    FROM measures WHERE topic = 0
)
SELECT * FROM ranked WHERE rank <= 30"""

TERM_TOPIC_SHARES = f"""
WITH {_MEASURE_CTES}
SELECT corpus, k, term_id, topic, est_count,
       est_count / sum(est_count) OVER (PARTITION BY corpus, k, term_id) AS share
FROM joint"""

TOPIC_DISTANCES = f"WITH {_TOPIC_CTES} SELECT * FROM distances"

TOPIC_SEPARATION = f"""
WITH {_TOPIC_CTES}
SELECT corpus, k, min(jsd) AS min_jsd, avg(jsd) AS mean_jsd,
       row_number() OVER (PARTITION BY corpus
                          ORDER BY min(jsd)::DECIMAL(18, 12) DESC, k)::INT AS rank
FROM distances GROUP BY corpus, k"""

TOPIC_MATCHES = f"""
WITH {_TOPIC_CTES},
topics AS (SELECT DISTINCT corpus, k, topic FROM phi),
candidates AS (
    SELECT corpus, t.k, t.topic, p.k AS parent_k, p.topic AS parent_topic
    FROM topics t JOIN topics p USING (corpus)
    WHERE p.k = (SELECT max(k) FROM topics WHERE corpus = t.corpus AND k < t.k)
),
aligned AS (
    SELECT c.*, coalesce(a.prob, 0) AS p, coalesce(b.prob, 0) AS q
    FROM candidates c
    JOIN (SELECT DISTINCT corpus, term_id FROM phi) w ON w.corpus = c.corpus
    LEFT JOIN phi a ON a.corpus = c.corpus AND a.term_id = w.term_id
                   AND a.k = c.k AND a.topic = c.topic
    LEFT JOIN phi b ON b.corpus = c.corpus AND b.term_id = w.term_id
                   AND b.k = c.parent_k AND b.topic = c.parent_topic
),
compared AS (
    SELECT corpus, k, topic, parent_k, parent_topic,
           sum(CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END
               + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END) / 2 AS jsd
    FROM aligned GROUP BY ALL
)
SELECT * FROM compared
QUALIFY row_number() OVER (PARTITION BY corpus, k, topic
                           ORDER BY jsd::DECIMAL(18, 12), parent_topic) = 1"""

TOPIC_COHERENCE = f"""
WITH {TWEET_FEATURES}, {_TOPIC_CTES},
present AS (SELECT * FROM phi JOIN (SELECT corpus, term, doc_freq FROM terms) USING (corpus, term)
            WHERE rank <= 30),
held AS (SELECT * FROM bags SEMI JOIN present USING (corpus, term)),
together AS (
    SELECT corpus, a.term AS term_a, b.term AS term_b, count(*) AS n
    FROM held a JOIN held b USING (corpus, doc_id) GROUP BY ALL
),
pairs AS (
    SELECT corpus, k, topic, a.term AS term_a, b.term AS term_b, a.doc_freq
    FROM present a JOIN present b USING (corpus, k, topic) WHERE a.rank < b.rank
)
SELECT corpus, k, topic, count(doc_freq)::INT AS n_pairs,
       avg(ln((coalesce(n, 0) + 1) / doc_freq)) AS coherence
FROM (SELECT DISTINCT corpus, k, topic FROM phi)
LEFT JOIN pairs USING (corpus, k, topic) LEFT JOIN together USING (corpus, term_a, term_b)
GROUP BY ALL"""

TOPIC_SENTIMENT_PROFILE = f"""
WITH {PREPARED_TWEETS}, {MIXTURE_CTES}
SELECT *, topic_mass / nullif(sum(topic_mass) OVER (PARTITION BY corpus, k, topic), 0)
          AS sentiment_share
FROM (SELECT corpus, k, topic, sentiment, count(*) AS n_posts, sum(share) AS topic_mass
      FROM shares JOIN labelled USING (corpus, doc_id) GROUP BY ALL)"""

TOPIC_TRENDS = f"""
WITH {PREPARED_TWEETS}, {MIXTURE_CTES},
daily AS (
    SELECT *, sum(token_mass) OVER (PARTITION BY corpus, k, day) AS day_mass
    FROM (SELECT corpus, k, day, topic,
                 count(*) AS n_posts, sum(share * logged_length) AS token_mass
          FROM shares JOIN prepared USING (corpus, doc_id)
          JOIN (SELECT DISTINCT doc_id, created_at::DATE AS day FROM tweets) USING (doc_id)
          GROUP BY ALL)
)
SELECT *, share / nullif(prior_share, 0) AS lift
FROM (SELECT * EXCLUDE (day_mass), token_mass / nullif(day_mass, 0) AS share,
             (SELECT sum(token_mass) / nullif(sum(day_mass), 0) FROM daily
              WHERE (corpus, k, topic) = (d.corpus, d.k, d.topic)
                AND day BETWEEN d.day - 7 AND d.day - 1) AS prior_share
      FROM daily d)"""

REPRESENTATIVE_POSTS = f"""
WITH {PREPARED_TWEETS}, {MIXTURE_CTES}
SELECT corpus, k, topic,
       row_number() OVER (PARTITION BY corpus, k, topic ORDER BY share DESC, doc_id)::INT AS rank,
       doc_id, share, clean_text
FROM shares JOIN prepared USING (corpus, doc_id) QUALIFY rank <= 10"""

TOPIC_REPORT = f"""
WITH {TWEET_FEATURES}, {_MEASURE_CTES}
SELECT corpus, k, topic, m.rank, term_id, term, prob, topic_share, est_count,
       coalesce(term_count, 0) AS term_count,
       0.6 * log_prob + 0.4 * log_lift AS relevance, saliency,
       (SELECT min(jsd) FROM distances d
        WHERE d.corpus = m.corpus AND d.k = m.k AND m.topic IN (topic_a, topic_b)) AS nearest_jsd
FROM measures m LEFT JOIN terms USING (corpus, term) WHERE m.rank <= 30"""
