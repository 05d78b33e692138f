"""Tables maintained incrementally by streaming queries.

Every table is exact: late rows are never dropped, duplicates are counted once, and the result
does not depend on arrival order, micro-batch boundaries or restarts.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    count,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    year,
    zip_with,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from undertone.columns import MODEL_KEY, POST_KEY, TERM_KEY, TEXT_KEY, TOPIC_KEY
from undertone.functions.sentiment import count_by_sentiment
from undertone.operators import (
    features,
    mixtures,
    preparation,
    scoring,
    sentiment,
    topics,
)
from undertone.operators.lookups import fits_inline, join_lookup, join_salted
from undertone.session import default_settings
from undertone.sources.batch_table import BatchTable
from undertone.sources.csv_files import parse_time, unusable_records, usable_records
from undertone.sources.storage import (
    outside_scope,
    stage,
    staging_scope,
    get_folder_size,
)
from undertone.sources.tables import ANY_FILE_AGE
from undertone.streaming.state import deduplicate_stream, start_query

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass
class StreamingTable(ABC):
    """Base class for a table stored in ``folder`` alongside its streaming query's checkpoint.

    The checkpoint makes Spark replay an unfinished micro-batch with the same rows and batch ID,
    and table writes are idempotent. Together they provide exactly-once semantics.

    Word lists too large to inline in a streaming query are joined to each micro-batch by a separate
    query that writes to an intermediate folder. A replayed batch only adds duplicates there.
    """

    spark: SparkSession
    folder: str

    key: ClassVar[Sequence[str]] = ()
    word_lists: ClassVar[Sequence[str]] = ()

    @property
    def table(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/table", self.key)

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the queries on ``stream``, passing kwargs to Spark's ``trigger``."""
        writers = [writer for step in self._steps(stream) for writer in step]
        return [
            start_query(self.spark, w.trigger(**trigger) if trigger else w)
            for w in writers
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        # Cap listing parallelism, or Spark launches one task per file just to get its size.
        listing_conf = {
            LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)
        }
        with default_settings(self.spark, listing_conf):
            for step in self._steps(stream):
                queries = [
                    start_query(self.spark, w.trigger(availableNow=True)) for w in step
                ]
                try:
                    for query in queries:
                        query.awaitTermination()
                finally:
                    for query in queries:
                        query.stop()

    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""
        return self.table.read()

    def _apply_lists(self, df: DataFrame) -> DataFrame:
        """Apply the row-level transformations that depend on ``word_lists``."""
        return df

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Transform the output of ``_apply_lists`` into the stream of rows to upsert."""

    def _steps(self, stream: DataFrame) -> list[list[DataStreamWriter]]:
        """Return the stream writers grouped by step. Later steps read earlier steps' output."""
        if not self._relays:
            return [self._writers(self._apply_lists(stream))]
        relay_path = f"{self.folder}/relay"

        def write_relay_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self._apply_lists(batch_df).write.mode("append").parquet(relay_path)

        if not get_folder_size(self.spark, relay_path):
            write_relay_batch(self.spark.createDataFrame([], stream.schema), 0)
        writer = stream.writeStream.foreachBatch(write_relay_batch)
        reader = self.spark.readStream.schema(
            self.spark.read.parquet(relay_path).schema
        )
        return [
            [writer.option("checkpointLocation", f"{relay_path}_checkpoint")],
            self._writers(reader.options(**ANY_FILE_AGE).parquet(relay_path)),
        ]

    @cached_property
    def _relays(self) -> bool:
        can_inline = all(fits_inline(getattr(self, name)) for name in self.word_lists)
        if get_folder_size(self.spark, f"{self.folder}/relay"):
            return True
        if not can_inline and get_folder_size(self.spark, f"{self.folder}/checkpoint"):
            raise ValueError("The word lists are not those that this feed began with.")
        return not can_inline

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        writer = (
            self._changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )
        return [writer.option("checkpointLocation", f"{self.folder}/checkpoint")]


def parse_post_records(records: DataFrame) -> DataFrame:
    """Select the key, parsed ``created_at`` and ``tweet`` from CSV records with an ID and text."""
    with_text = preparation.drop_empty(usable_records(records), "tweet")
    return with_text.select(
        *POST_KEY, parse_time(col("created_at")).alias("created_at"), "tweet"
    )


@dataclass
class RecordTable(StreamingTable):
    """Deduplicated CSV records that have text. Records with an invalid ID go to ``quarantine``."""

    def _changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(parse_post_records(stream), POST_KEY)

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        quarantine_writer = unusable_records(stream).writeStream.format("parquet")
        quarantine_writer.option("path", f"{self.folder}/quarantine")
        quarantine_writer.option(
            "checkpointLocation", f"{self.folder}/quarantine_checkpoint"
        )
        return [*super()._writers(stream), quarantine_writer]


@dataclass
class PreparedPostTable(StreamingTable):
    """Prepared posts from a tweet stream. A duplicate with a lower ID replaces the stored post."""

    stop_words: DataFrame
    lexicon: DataFrame

    key = TEXT_KEY
    word_lists = ("stop_words", "lexicon")

    def _apply_lists(self, df: DataFrame) -> DataFrame:
        cleaned = preparation.clean_posts(preparation.select_posts(df), self.stop_words)
        scored = sentiment.score_polarity(cleaned, self.lexicon)
        return scored.select(*POST_KEY, "clean_text", "polarity")

    def _changes(self, stream: DataFrame) -> DataFrame:
        return sentiment.label_polarity(preparation.dedup_posts(stream)).drop(
            "polarity"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(self.spark):
            # Stage the micro-batch because the join with a large word list scans it twice.
            posts = stage(batch_df) if self._relays else batch_df
            self.table.upsert(
                preparation.tokenize(posts, self.stop_words).drop("words"), batch_id
            )


@dataclass
class HourlySentimentTable(StreamingTable):
    """Tweet counts by sentiment class and hour posted. Posts with no timestamp get a null hour."""

    lexicon: DataFrame

    key = ("corpus", "hour_start")
    word_lists = ("lexicon",)

    def _apply_lists(self, df: DataFrame) -> DataFrame:
        posts = preparation.drop_empty(
            preparation.select_posts(df, keep=["created_at"])
        )
        return sentiment.label_polarity(
            sentiment.score_polarity(posts, self.lexicon)
        ).select(
            *POST_KEY,
            "sentiment",
            _truncate_to_hour(col("created_at")).alias("hour_start"),
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(stream, POST_KEY)
            .groupBy(*self.key)
            .agg(*count_by_sentiment())
        )


def _truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a wall-clock time to the hour. ``date_trunc`` would apply the session time zone."""
    parts = (year(timestamp), month(timestamp), day(timestamp), hour(timestamp))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


@dataclass
class TokenStreamingTable(StreamingTable):
    """Base class for streaming tables computed from tokenized tweets."""

    stop_words: DataFrame

    word_lists = ("stop_words",)

    def _apply_lists(self, df: DataFrame) -> DataFrame:
        cleaned = preparation.clean_posts(preparation.select_posts(df), self.stop_words)
        tokenized = preparation.tokenize(cleaned, self.stop_words)
        return tokenized.select(*POST_KEY, "clean_text", "tokens")


@dataclass
class TermStatisticsTable(TokenStreamingTable):
    """Per-term counts and IDF weights over the distinct texts in a tweet stream.

    Each new text changes all IDF weights, so only counts are stored and IDF is computed on read.
    """

    key = TERM_KEY
    # Sentinel term added to every text so its frequency is the text count. No real token is empty.
    EVERY_TEXT = ""

    def _changes(self, stream: DataFrame) -> DataFrame:
        distinct_texts = deduplicate_stream(stream, TEXT_KEY, hot=True)
        return features.term_statistics(
            distinct_texts.withColumn("tokens", array_append("tokens", self.EVERY_TEXT))
        )

    def read(self) -> DataFrame:
        counts = self.table.read()
        is_total = col("term") == self.EVERY_TEXT
        totals = counts.filter(is_total).select(
            "corpus", col("doc_freq").alias("n_texts")
        )
        idf = features.inverse_doc_frequency(col("n_texts"), col("doc_freq"))
        terms = join_lookup(
            counts.filter(~is_total), totals, ["corpus"], salt_by="term"
        )
        return terms.select(*counts.columns, idf.alias("idf"))


@dataclass
class PredictionTable(TokenStreamingTable):
    """Per-post predictions for a tweet stream, using a saved classifier's ``term_weights``."""

    term_weights: DataFrame

    @cached_property
    def _scorer(self) -> scoring.Scorer:
        return scoring.Scorer(self.term_weights)

    def _changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.drop("clean_text"), POST_KEY)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self._scorer.apply(batch_df), batch_id)


@dataclass
class TopicPrevalenceTable(StreamingTable):
    """Token share per topic and invalid mixtures per model, aggregated from logged mixtures."""

    key = TOPIC_KEY

    def _changes(self, stream: DataFrame) -> DataFrame:
        deduplicated = deduplicate_stream(stream, [*MODEL_KEY, "doc_id"])
        return mixtures.topic_totals(deduplicated, "logged_length")

    def read(self) -> DataFrame:
        return mixtures.topic_prevalence(self.table.read())


@dataclass
class TopicModelTable(TokenStreamingTable):
    """The ``k``-topic models, initialized from ``saved`` and updated online from new tweet texts.

    Uses stepwise expectation maximization (Cappe and Moulines, 2009). Each micro-batch's weights
    are allocated across the current topics and added to them, so topic IDs are stable. Existing
    weights decay by half for every ``half_life`` new texts in their corpus, allowing topic drift.
    Unlike the other streaming tables, the result depends on micro-batch boundaries.
    """

    vocabulary: DataFrame
    saved: DataFrame
    k: int
    half_life: float = 100_000

    key = (*MODEL_KEY, "term_id")

    @property
    def table(self) -> BatchTable:
        # Each batch holds the full model, so snapshots save readers from merging older batches.
        return BatchTable(
            self.spark, f"{self.folder}/table", self.key, snapshot_interval=5
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, TEXT_KEY, hot=True).select(
            *POST_KEY, "tokens"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        models = self.table.read(through=batch_id - 1) if batch_id else self.saved
        with staging_scope(self.spark):
            self.table.upsert(
                self._learn(models.filter(col("k") == self.k), batch_df), batch_id
            )

    @cached_property
    def _vectorizer(self) -> features.Vectorizer:
        with outside_scope():
            return features.Vectorizer(self.vocabulary)

    def _learn(self, models: DataFrame, texts: DataFrame) -> DataFrame:
        vectors = stage(self._vectorizer.apply(texts))
        deltas = topics.expected_weights(vectors, models, self.k)
        decay_factors = vectors.groupBy("corpus").agg(
            F.pow(0.5, count("*") / self.half_life).alias("retained")
        )
        updated_weights = zip_with(
            "weights",
            coalesce("learned", array_repeat(lit(0.0), "k")),
            lambda weight, delta: coalesce("retained", lit(1.0)) * weight + delta,
        )
        joined = models.join(
            deltas.withColumnRenamed("weights", "learned"), list(self.key), "left"
        )
        with_decay = join_salted(joined, decay_factors, ["corpus"], "left", "term_id")
        return with_decay.select(*self.key, updated_weights.alias("weights"))
