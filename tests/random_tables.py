"""Synthetic input tables containing many small corpora of random, dirty data."""

import math
import random

WORDS = "vote mail jobs rally taxes court good nice poor very truly them this über 投票投票".split()
NOISE_TOKENS = [
    *[
        "not",
        "no",
        "Never",
        "don't",
        "VOTE",
        "This",
        "#tag",
        "@a_b",
        "#",
        "a",
        "x&y",
        "http://x",
    ],
    *[
        "🔥🔥🔥🔥",
        '"',
        '""',
        ",",
        "\\",
        "'",
        "....",
        "!",
        "\n",
        "\t",
        "\u2003",
        "\u200b",
        "",
    ],
]
TOPIC_COUNTS = (2, 3, 5, 15)
