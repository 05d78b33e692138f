"""DuckDB SQL equivalents of the preparation jobs."""

TWEET_POSTS = "posts AS (SELECT corpus, doc_id, tweet AS text FROM tweets)"

_STRIP_PUNCTUATION_TEMPLATE = r"""trim(regexp_replace(
    translate({text}, '.,:;{{}}[]-_=+()*!$%^~`', repeat(' ', 21)),
    '[\t-\r\x1c-\x1f\x{{85}}\p{{Z}}]+', ' ', 'g'), ' ')"""

# Common table expressions over a table `posts(corpus, doc_id, text)`.
PREPARATION_CTES = rf"""
stop_lists AS (
    SELECT coalesce(list(word) FILTER (list_name = 'first'), []) AS raw_words,
           coalesce(list(lower(word)) FILTER (list_name = 'second'), []) AS token_words
    FROM stop_words
),
filtered AS (
    SELECT corpus, doc_id, text, token_words,
           CASE WHEN text IS NOT NULL THEN lower(coalesce(array_to_string(list_filter(
               string_split(text, ' '),
               lambda w: length(w) >= 4 AND NOT list_contains(raw_words, w)
                   AND NOT contains(w, 'http') AND NOT contains(w, '&')), ' '), ''))
           END AS filtered_text
    FROM posts, stop_lists
),
cleaned AS (
    SELECT corpus, doc_id, text, {_STRIP_PUNCTUATION_TEMPLATE.format(text="filtered_text")} AS clean_text,
           string_split(clean_text, ' ') AS words,
           list_filter(words, lambda w: NOT list_contains(token_words, w)) AS tokens
    FROM filtered
    WHERE clean_text <> ''
),
prepared AS (
    SELECT corpus, min(doc_id) AS doc_id, clean_text, tokens, len(tokens)::INT AS doc_length
    FROM cleaned GROUP BY corpus, clean_text, tokens
),
texts AS (SELECT DISTINCT * FROM posts WHERE text <> ''),
spoken AS (
    SELECT corpus, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(text), '[\p{{L}}'']+') AS words FROM texts)
),
in_context AS (
    SELECT corpus, doc_id, polarity, lag(intensity) OVER post AS boost,
           CASE WHEN boost IS NULL THEN lag(word) OVER post ELSE lag(word, 2) OVER post END AS prior
    FROM spoken LEFT JOIN lexicon USING (word)
    WINDOW post AS (PARTITION BY corpus, doc_id ORDER BY place)
),
hits AS (
    SELECT corpus, doc_id,
           CASE WHEN boost IS NULL THEN polarity ELSE greatest(-1, least(1, polarity * boost)) END
           * CASE WHEN prior IN ('no', 'not', 'never') OR prior LIKE '%n''t' THEN -0.5 ELSE 1 END
           AS value
    FROM in_context WHERE polarity IS NOT NULL
),
scored AS (
    SELECT corpus, doc_id, count(value)::INT AS n_hits,
           coalesce(sum(value)::DOUBLE / count(value), 0) AS polarity,
           CASE WHEN sum(value) > 0 THEN 'positive' WHEN sum(value) < 0 THEN 'negative'
                ELSE 'neutral' END AS sentiment
    FROM texts LEFT JOIN hits USING (corpus, doc_id) GROUP BY corpus, doc_id
),
labelled AS (
    SELECT corpus, doc_id, clean_text, sentiment, tokens, doc_length
    FROM prepared JOIN scored USING (corpus, doc_id)
)"""

PREPARED_TWEETS = f"{TWEET_POSTS}, {PREPARATION_CTES}"

SELECT_POSTS = f"WITH {TWEET_POSTS} SELECT * FROM posts WHERE text <> ''"

LABEL_SENTIMENT = f"WITH {PREPARED_TWEETS} SELECT * FROM scored"

FILTER_WORDS = (
    f"WITH {PREPARED_TWEETS} SELECT corpus, doc_id, filtered_text FROM filtered"
)

STRIP_PUNCTUATION = f"""
SELECT corpus, doc_id, {_STRIP_PUNCTUATION_TEMPLATE.format(text="tweet")} AS stripped_text FROM tweets"""

CLEAN_POSTS = f"WITH {PREPARED_TWEETS} SELECT corpus, doc_id, clean_text FROM cleaned"

DEDUP_POSTS = f"""
WITH {PREPARED_TWEETS}
SELECT corpus, min(doc_id) AS doc_id, clean_text, count(DISTINCT doc_id) AS n_posts
FROM cleaned GROUP BY corpus, clean_text"""

TOKENIZE_POSTS = f"""
WITH {PREPARED_TWEETS}
SELECT corpus, doc_id, words, tokens, len(tokens)::INT AS doc_length FROM cleaned"""

PREPARE_POSTS = f"WITH {PREPARED_TWEETS} SELECT * FROM labelled"

PREVIEW_POSTS = f"""
WITH {PREPARED_TWEETS}
SELECT * FROM (SELECT DISTINCT corpus, doc_id, text AS tweet, clean_text FROM cleaned)
QUALIFY row_number() OVER (PARTITION BY corpus ORDER BY doc_id) <= 10"""

CLEANING_FUNNEL = f"""
WITH {PREPARED_TWEETS}
SELECT corpus, count(*) AS n_rows, count(DISTINCT doc_id) AS n_posts,
       count(DISTINCT doc_id) FILTER (text <> '') AS n_with_text,
       (SELECT count(DISTINCT doc_id) FROM cleaned WHERE corpus = p.corpus) AS n_cleaned,
       (SELECT count(*) FROM prepared WHERE corpus = p.corpus) AS n_distinct,
       (SELECT count(*) FROM prepared WHERE corpus = p.corpus AND doc_length > 0) AS n_with_tokens,
       (SELECT coalesce(sum(doc_length), 0) FROM prepared WHERE corpus = p.corpus)::BIGINT
           AS n_tokens
FROM posts p GROUP BY corpus"""

LABEL_CONFLICTS = f"""
WITH {PREPARED_TWEETS}
SELECT corpus, min(doc_id) AS doc_id, clean_text, arg_min(sentiment, doc_id) AS kept_sentiment,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       count(*) FILTER (sentiment = 'neutral') AS n_neutral,
       count(*) FILTER (sentiment = 'positive') AS n_positive
FROM (SELECT DISTINCT corpus, doc_id, clean_text FROM cleaned) JOIN scored USING (corpus, doc_id)
GROUP BY corpus, clean_text HAVING count(DISTINCT sentiment) > 1"""
