"""Derived input tables shared by multiple jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from undertone.operators import features, preparation
from undertone.sources.storage import stage
from undertone.sources.tables import read_table, ensure_parallelism


@dataclass(frozen=True)
class Inputs:
    """Accessors for the tables in a data directory and the posts at each preparation stage."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def posts(self) -> DataFrame:
        """Return all rows of ``tweets`` as ``(corpus, doc_id, text)``."""
        return ensure_parallelism(preparation.select_posts(self.table("tweets")))

    def cleaned(self) -> DataFrame:
        """Return rows with non-empty cleaned text, including duplicate rows and texts."""
        posts = preparation.drop_empty(self.posts())
        return preparation.clean_posts(posts, self.table("stop_words"))

    def tokenized(self) -> DataFrame:
        """Return the cleaned rows with their tokens."""
        return preparation.tokenize(self.cleaned(), self.table("stop_words"))

    def prepared(self) -> DataFrame:
        """Return tokenized posts, deduplicated by corpus and cleaned text."""
        posts = preparation.drop_empty(self.posts())
        return preparation.prepare_posts(posts, self.table("stop_words"))

    def labelled(self) -> DataFrame:
        """Return the prepared posts with their ``sentiment`` label."""
        posts = preparation.drop_empty(self.posts())
        return preparation.prepare_posts(
            posts, self.table("stop_words"), self.table("lexicon")
        )

    def saved_model(self, k: int) -> tuple[DataFrame, DataFrame]:
        """Return the saved ``k``-topic matrices and the saved vocabulary terms they cover."""
        topics = self.table("saved_topics").filter(col("k") == k)
        return topics, self.table("saved_terms").join(
            topics, ["corpus", "term_id"], "semi"
        )


@dataclass(frozen=True)
class Corpora:
    """Prepared posts and their fitted vocabulary, both staged for reuse."""

    posts: DataFrame
    vocabulary: DataFrame

    @classmethod
    def fit(cls, prepared: DataFrame) -> "Corpora":
        posts = stage(prepared.drop("clean_text"))
        return cls(posts, features.fit_vocabulary(posts))

    def vectors(self, *keep: str) -> DataFrame:
        """Return each post's TF-IDF vector, passing through the columns in ``keep``."""
        return features.vectorize(self.posts, self.vocabulary, keep)
