"""Test helpers for generating synthetic text and small DataFrames with edge-case rows."""

import random
from itertools import product

from pyspark.sql.functions import col, lit

from undertone.sources.storage import stage

DOCUMENTS_SCHEMA = "doc_id long, text string"
_SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "si", "tö", "vu", "zé", "bo", "di"]
VOCABULARY = [
    "".join(parts) for n in (2, 3, 4) for parts in product(_SYLLABLES, repeat=n)
]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    *"score size start end words node root block taken count chosen label item slot".split(),
    *["fingerprint", "component_id", "_salt", "odd.name"],
]

EDGE_CASE_TEXTS = [
    *[None, "", " \t\n", "one", "two words", "\x00\x00"],
    *["ÀÉ İ \N{KELVIN SIGN} ΑΣ", "語文字。😀 “x”", "...!?"],
]


def random_words(seed, count):
    return random.Random(seed).choices(VOCABULARY, k=count)


def prose(seed, n_sentences=8, length=9):
    """Generate deterministic random sentences that are unique to ``seed``."""
    return " ".join(
        " ".join(random_words(f"{seed}/{n}", length)).capitalize() + "."
        for n in range(n_sentences)
    )


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return stage(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(3)
    )


def make_dirty_table(df):
    """Add duplicate rows, a row with a null id and extra columns with conflicting names."""
    id_col = df.columns[0]
    null_id_df = df.limit(1).withColumn(id_col, lit(None).cast("long"))
    dirty_df = df.union(df.filter(col(id_col) % 3 == 0)).union(null_id_df)
    extra_cols = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return stage(
        dirty_df.coalesce(3).withColumns({name: lit(name) for name in extra_cols})
    )


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def reference_components(nodes, edges):
    """Compute connected components by minimum-label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
