"""Small input tables covering edge cases. All posts and files are synthetic."""

import math
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from undertone.sources.tables import SCHEMAS

# Corpus names that cover edge cases in partition directory naming.
MAIN = "main"
MARKED = "a/b=c 5%é*"
NUMERIC = "007"
NAMELESS = ""
SILENT = "silent"
# DST starts on this date in the test session's time zone, so 02:00-02:59 does not exist.
START_TIME = datetime(2024, 3, 10, 0, 30)
NAN = math.nan

TEXTS = {
    MAIN: [
        "Vote early, vote OFTEN!",
        "VOTE early vote often",
        "early vote often vote",
        "This vote early vote often",
        "This is about them",
        "win win! U.S.A.",
        "rally tonight\nhttps://example.com",
        "HTTP://X.CO jobs &amp; taxes",
        "#Vote2020 @some_user really? #### @@@@ #...",
        "mail\u00a0ballots\u2003count\u200bhere\x1fagain\x85",
        ".... ----",
        "good rally #vote2020",
        "not good rally #vote2020",
        "bad good rally #vote2020",
        "isn't very good, never truly awful",
        "fine nice poor",
        "extremely great and truly great, but meh",
        "🔥🔥🔥🔥 🔥🔥 голос 投票投票 \uffffend",
        'say "hello", back\\slash',
        " ".join(["awful taxes"] * 1500),
        "   ",
        "",
        None,
    ],
    MARKED: ["good rally #vote2020", "awful rally", "plain rally", "great rally again"],
    NUMERIC: ["lonely post"],
    NAMELESS: ["good jobs", "great taxes"],
    SILENT: ["This Them", None, "no"],
}

LEXICON = [
    ("good", "0.7", None),
    ("bad", "-0.7", None),
    ("great", "0.8", None),
    ("awful", "-1", None),
    ("fine", "0.1", None),
    ("nice", "0.2", None),
    ("poor", "-0.3", None),
    ("meh", "0", None),
    ("very", None, "1.3"),
    ("extremely", None, "2"),
    ("truly", "0.1", "1.5"),
    ("rally", None, None),
]

STOP_WORDS = [
    *[("first", word) for word in ("this", "this", "about", "them", "very", "Plain")],
    *[("second", word) for word in ("THIS", "them", "them", "s", "a", "again")],
]


def _make_csv_record(doc_id, text, created_at="2024-03-10 02:15:00"):
    return f"{doc_id},1,2,{created_at},{text},3,4,app,town,2024-03-11 00:00:00"


SAVED_TERMS = [
    *[
        (term_id, MAIN, term, 0.5 + term_id % 3)
        for term_id, term in zip(
            (0, 1, 2, 5, 2**40), ("vote", "rally", "taxes", "gone", "good")
        )
    ],
    (3, MAIN, "", 1.0),
    (0, MARKED, "rally", 1.0),
    (1, MARKED, "great", 2.0),
    (0, "retired", "vote", 1.0),
    (0, SILENT, "vote", 1.0),
]

SAVED_TOPICS = [
    *[
        (
            term_id,
            MAIN,
            k,
            [1.0 + (term_id + 3) * (topic + k) % 11 for topic in range(k)],
        )
        for k, term_ids in (
            (2, (0, 1, 9)),
            (5, (0, 1, 2, 5, 9, 2**40)),
            (15, (0, 1, 2)),
        )
        for term_id in term_ids
    ],
    (0, MARKED, 3, [1.0, 2.0, 1.0]),
    (1, MARKED, 3, [1.0, 2.0, 3.0]),
    (0, "retired", 5, [1.0, 2.0, 3.0, 4.0, 5.0]),
    (0, SILENT, 5, [1.0] * 5),
    (0, NUMERIC, 5, [1.0] * 5),
]

SAVED_CLASSIFIER = [
    (MAIN, "negative", None, -0.25),
    (MAIN, "negative", 2, 3.0),
    (MAIN, "positive", None, 0.125),
    (MAIN, "positive", 2**40, 1.5),
    (MAIN, "positive", 3, 9.0),
    (MAIN, "positive", 77, 9.0),
    (MAIN, "sarcastic", 0, 9.0),
    (MARKED, "neutral", 0, 0.5),
]

LOGGED_MIXTURES = [
    (100, MAIN, 2, 4, [0.8, 0.2]),
    (100, MAIN, 2, 4, [0.8, 0.2]),
    (101, MAIN, 2, 9, [0.5, 0.500000000001]),
    (102, MAIN, 2, 0, [0.8, 0.2]),
    (999, MAIN, 2, 5, [0.0, 1.0]),
    *[
        (103 + n, MAIN, 2, 3, invalid)
        for n, invalid in enumerate(
            [
                None,
                [],
                [1.0],
                [0.0, 0.0],
                [NAN, 0.5],
                [None, 1.0],
                [0.5, 0.500001],
                [0.5, 0.5, 0.0],
            ]
        )
    ],
    (111, MAIN, 5, 3, [0.5, 0.25, 0.25, 0.0, 0.0]),
    (114, MAIN, 5, 7, [0.125, 0.125, 0.25, 0.5, 0.0]),
    (100, MAIN, 15, 4, [0.5] * 15),
    (101, MAIN, 15, 4, [0.0] * 15),
    (102, MAIN, 15, 4, None),
    (104, MAIN, 15, 4, [0.5] + [0.0] * 14),
    (105, MAIN, 15, 4, [NAN] * 15),
    (200, MARKED, 3, 0, [0.25, 0.25, 0.5]),
]


def _make_logged_scores():
    probs = [[0.7, 0.2, 0.1], [0.3, 0.4, 0.3], [0.29, 0.57, 0.14], [0.0, 0.0, 1.0]]
    probs.append([0.5, 0.5, 0.0])
    rows = [
        (
            doc_id,
            MAIN,
            name,
            point,
            doc_id % 2,
            doc_id % 3,
            probs[(doc_id * step + point) % 5],
        )
        for name, step, n_posts in (
            ("tfidf", 1, 11),
            ("topics", 2, 13),
            ("Topics", 3, 4),
        )
        for point in (0, 1)
        for doc_id in range(n_posts)
    ]
    invalid_scores = [
        (None, probs[0]),
        (3, probs[0]),
        (0, None),
        (0, [1.0]),
        (0, [NAN, 0.5, None]),
    ]
    return [
        *rows,
        *rows[:3],
        *[
            (50 + n, MAIN, "tfidf", 0, 7, *score)
            for n, score in enumerate(invalid_scores)
        ],
        (60, MAIN, "tfidf", 0, 0, 0, probs[0]),
        (60, MAIN, "topics", 0, 1, 1, probs[0]),
        *[(1, MARKED, name, 0, 0, 2, probs[3]) for name in ("tfidf", "topics")],
        *[
            (n, NAMELESS, "topics", point, 0, n, probs[1])
            for n in (0, 1)
            for point in (1, 2)
        ],
        (1, SILENT, "tfidf", 0, 0, None, None),
    ]


def _make_tweets():
    rows = []
    for first_id, (corpus, texts) in zip(range(100, 900, 100), TEXTS.items()):
        for n, text in enumerate(texts):
            posted_at = START_TIME + timedelta(minutes=25 * n)
            # Higher ids arrive first, forcing a streaming job to replace posts it already stored.
            collected_at = START_TIME + timedelta(days=30 - n)
            created_at = None if n % 7 == 6 else posted_at
            rows.append(
                (
                    first_id + n,
                    corpus,
                    1,
                    None,
                    created_at,
                    text,
                    *[None] * 4,
                    collected_at,
                )
            )
    return rows + rows[::5]


def write_tables(output_dir, rows_by_table):
    """Write all input tables to ``output_dir``. Tables missing from ``rows_by_table`` are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
