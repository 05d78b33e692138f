"""Toxicity classifier regularized to reduce its sensitivity to identity terms."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from undertone.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from undertone.llm.tables import working_space
from undertone.llm.tasks import toxic_terms
from undertone.llm.text import sanitize_utf8
from undertone.sources.storage import stage

# Identity terms. Terms in the same group can be substituted for one another in a sentence.
IDENTITY_GROUPS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("man", "woman"),
    ("men", "women"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

_ENTRIES_SCHEMA = "row long, term long, value double"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Training uses at most ``max_examples`` labelled documents. Features are unigrams, bigrams and
    stems. Of the ``max_terms`` most frequent in toxic examples, a term is kept if it occurs in at
    least two and is at least ``min_lift`` times as frequent there as in non-toxic examples.
    ``sparsity`` is the L1 penalty, and ``pairing`` is the penalty on squared logit differences
    under identity swaps, averaged over each sentence's swaps.
    """

    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS
    pairing: float = 5.0
    sparsity: float = 0.05
    min_lift: float = 3.0
    iterations: int = 600
    max_examples: int = MAX_EXAMPLES
    max_terms: int = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the terms that signal toxicity, their weights and the intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest.

        It depends only on the text, so duplicate rows score the same. Other columns are unaffected.
        """
        scorer = partial(toxic_terms.score, self.hashes, self.weights, self.intercept)

        def toxicity(texts: pa.Array) -> pa.Array:
            return scorer(texts)

        return arrow_udf(toxicity, "double")(sanitize_utf8(text))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on ``labels(doc_id, label)``, where 1 is toxic, with counterfactual logit pairing.

    Some identity terms occur mostly in toxic examples, so a plain classifier flags any mention.
    To counter this bias, each labelled sentence with an identity term is paired with its swapped
    variants, and their logit differences are penalised. Weights are non-negative, so benign words
    cannot offset toxic ones. See ``sample_labelled_examples`` for how irregular labels are handled.
    If there are no toxic examples, every text scores 0.
    """
    with working_space(documents.sparkSession):
        sample = sample_labelled_examples(documents, labels, settings.max_examples)
        examples = stage(sample.withColumn("example", xxhash64("text", "label")))
        example_ids, targets = _collect_sorted_columns(
            examples.select("example", "label")
        )
        if not targets.any():
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
        hashes, log_lifts = _build_vocabulary(examples, targets, settings)
        vectorize = partial(toxic_terms.example_vectors, hashes)
        entries = examples.withColumn("scale", lit(1.0)).mapInArrow(
            vectorize, _ENTRIES_SCHEMA
        )
        rows, terms, values = _collect_sorted_columns(entries)
        pair_ids, delta_terms, deltas = _collect_sorted_columns(
            _changes(examples, vectorize, settings)
        )

    weights, intercept = toxic_terms.fit(
        targets,
        (np.searchsorted(example_ids, rows), terms, values * log_lifts[terms]),
        (
            np.unique(pair_ids, return_inverse=True)[1],
            delta_terms,
            deltas * log_lifts[delta_terms],
        ),
        np.full(len(hashes), settings.sparsity),
        settings.iterations,
    )
    return ToxicityModel(
        hashes[weights > 0], (weights * log_lifts)[weights > 0], intercept
    )


def _build_vocabulary(
    examples: DataFrame, targets: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the terms associated with toxicity, and their log lifts."""

    def count_docs(label: int, term_hashes: np.ndarray | None) -> DataFrame:
        texts = examples.filter(col("label") == label).select("text")
        counts = texts.mapInArrow(
            partial(toxic_terms.count_terms, term_hashes), "term long, texts long"
        )
        return counts.groupBy("term").agg(F.sum("texts").alias("texts"))

    frequent_terms = (
        count_docs(1, None).filter("texts > 1").orderBy(desc("texts"), "term")
    )
    terms, toxic_counts = _collect_sorted_columns(
        frequent_terms.limit(settings.max_terms)
    )
    hashes, order = np.unique(terms.view(np.uint64), return_index=True)
    terms, doc_counts = _collect_sorted_columns(count_docs(0, hashes))
    clean_counts = np.bincount(
        np.searchsorted(hashes, terms.view(np.uint64)), doc_counts, len(hashes)
    )
    prior_odds = (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
    lift = (toxic_counts[order] / prior_odds + 1) / (clean_counts + 1)
    return hashes[lift >= settings.min_lift], np.log(lift[lift >= settings.min_lift])


def _changes(
    examples: DataFrame, vectorize: partial, settings: ToxicitySettings
) -> DataFrame:
    """Compute each pair's feature delta (original minus swapped), scaled for the pairing penalty."""
    swap = partial(toxic_terms.swap_identities, settings.identity_groups)
    signed_texts = [
        struct(col(col_name).alias("text"), lit(sign).alias("sign"))
        for col_name, sign in (("sentence", 1), ("swapped", -1))
    ]
    return (
        examples.mapInArrow(swap, "sentence string, swapped string, n_swaps long")
        .distinct()
        .withColumn("example", xxhash64("sentence", "swapped"))
        .select("example", "n_swaps", inline(array(signed_texts)))
        .withColumn("scale", col("sign") * sqrt(settings.pairing / col("n_swaps")))
        .mapInArrow(vectorize, _ENTRIES_SCHEMA)
        .groupBy("row", "term")
        .agg(F.sum("value").alias("value"))
        .filter("value != 0")
    )


def _collect_sorted_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect columns in deterministic row order. Size is bounded by the sample or vocabulary."""
    table = df.toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [column.to_numpy() for column in sorted_table.columns]
