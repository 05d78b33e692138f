"""Synthetic posts with ground-truth topics and sentiments."""

import random

from undertone.columns import SENTIMENTS

THEMES = ("court", "health", "wages")
SENTIMENT_CUES = {"negative": ["awful"], "neutral": [], "positive": ["great"]}
SCHEMA = (
    "corpus string, doc_id long, theme string, sentiment string, tokens array<string>"
)


def generate_planted_rows(corpora=("c", "d"), n_posts=300):
    """Generate posts with 12 words from one theme, a unique word and a sentiment cue, if any."""
    rng = random.Random(11)
    rows = []
    for corpus in corpora:
        for _ in range(n_posts):
            theme, sentiment = rng.choice(THEMES), rng.choice(SENTIMENTS)
            words = [f"{theme}{rng.randrange(20)}" for _ in range(12)]
            tokens = [*words, f"rare{len(rows)}", *SENTIMENT_CUES[sentiment]]
            rows.append((corpus, len(rows), theme, sentiment, tokens))
    return rows
