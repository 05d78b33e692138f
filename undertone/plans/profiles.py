"""Jobs that profile the content of each corpus."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import profiles
from undertone.plans.inputs import Corpora, Inputs


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prepared post counts by class and net sentiment for each hashtag and mention."""
    return profiles.tag_sentiment(Inputs(spark, data_dir).labelled())


def class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 terms by TF-IDF weight for each sentiment class."""
    corpora = Corpora.fit(Inputs(spark, data_dir).labelled())
    return profiles.class_top_terms(corpora.posts, corpora.vocabulary)


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct text counts, distinct term counts and post lengths to size a full run."""
    return profiles.corpus_profile(Inputs(spark, data_dir).tokenized())


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms with at least 0.1% of the tokens before deduplication, to detect mass posting."""
    return profiles.frequent_terms(Inputs(spark, data_dir).tokenized())
