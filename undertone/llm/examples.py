"""Sampling of labelled training examples for classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from undertone.llm.tables import deduplicate_by_id
from undertone.llm.text import sanitize_utf8
from undertone.operators.lookups import broadcast_if_small
from undertone.sources.storage import stage

MAX_EXAMPLES = 20_000


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash and return distinct ``(text, label)`` rows.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 (including null) and labels
    with no matching document are ignored. Duplicate texts count once so they cannot dominate the
    sample, and null texts are treated as empty. Ids are handled by ``deduplicate_by_id``, so a
    duplicate id contributes a single text. For unsampled documents, only the ids are shuffled.
    """
    sample = (
        labels.filter(col("label").isin(0, 1))
        .select("doc_id", col("label").cast("int"))
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    sampled_labels = broadcast_if_small(stage(sample))
    return (
        deduplicate_by_id(
            documents.select("doc_id", "text").join(sampled_labels, "doc_id", "semi")
        )
        .join(sampled_labels, "doc_id")
        .select(sanitize_utf8("text").alias("text"), "label")
        .distinct()
    )
