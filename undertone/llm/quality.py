"""Text quality classification using logistic regression on hashed word n-grams."""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from undertone.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from undertone.llm.tables import working_space
from undertone.llm.tasks import ftrl
from undertone.llm.tasks.ftrl import FtrlSettings
from undertone.llm.text import sanitize_utf8
from undertone.sources.storage import stage


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    settings: FtrlSettings

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality.

        Null and empty texts are scored on the intercept alone. The score depends only on the text,
        so duplicate rows get the same score and other columns are unaffected.
        """
        scorer = partial(ftrl.score, self.weights, self.settings)

        def score_quality(texts: pa.Array) -> pa.Array:
            return scorer(texts)

        return arrow_udf(score_quality, "double")(sanitize_utf8(text))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    epochs: int = 3,
    max_examples: int = MAX_EXAMPLES,
    examples_per_shard: int = 2000,
) -> QualityModel:
    """Train a quality classifier on at most ``max_examples`` documents.

    In ``labels(doc_id, label)``, 1 means high quality. Examples from ``sample_labelled_examples``
    are hash-partitioned into shards of about ``examples_per_shard``. In each epoch, every shard
    runs follow-the-regularized-leader (FTRL) updates from the shared state, and the resulting
    states are averaged. The model does not depend on input partitioning. With no training
    examples, every text scores 0.5.
    """
    state = np.zeros((2, settings.size))
    with working_space(documents.sparkSession):
        examples = stage(sample_labelled_examples(documents, labels, max_examples))
        n_shards = max(1, ceil(examples.count() / examples_per_shard))
        for epoch in range(epochs):
            train_shards = partial(ftrl.train_shards, state, settings)
            deltas = (
                examples.withColumn("turn", xxhash64("text", "label", lit(epoch)))
                .withColumn("shard", pmod("turn", lit(n_shards)).cast("int"))
                .repartitionById(n_shards, "shard")
                .sortWithinPartitions("shard", "turn")
                .mapInArrow(train_shards, "index long, z double, n double")
                .groupBy("index")
                .agg(F.sum("z"), F.sum("n"))
                .toArrow()
            )
            indices, *delta_sums = (column.to_numpy() for column in deltas.columns)
            state[:, indices] += np.array(delta_sums) / n_shards
    return QualityModel(settings.weights(*state), settings)
