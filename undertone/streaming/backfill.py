"""Jobs that backfill streaming tables from a folder of historical input tables.

Historical data is written to an inbox folder in batches, oldest first. After each batch, the
stream resumes from its checkpoint, processes the available data and stops, as it would under a
scheduler. After the backfill, the stream can continue with new data arriving in its inbox.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, unix_seconds, xxhash64

from undertone.columns import TOPIC_KEY
from undertone.operators import diagnostics, features, scoring
from undertone.plans.inputs import Inputs
from undertone.settings import DEFAULT_TOPICS
from undertone.sources.archive import unpack_files
from undertone.sources.csv_files import read_records, stream_inbox
from undertone.sources.storage import (
    list_committed_partitions,
    mark_committed,
    stage,
    make_unique_path,
)
from undertone.sources.tables import ANY_FILE_AGE, SCHEMAS, ensure_parallelism
from undertone.streaming import feeds

BACKFILL_BATCHES = 3


def stream_tweet_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming CSV files into a deduplicated table of the records that have text."""
    target = feeds.RecordTable(
        spark, output_dir or make_unique_path(spark, "stream_tweet_files")
    )
    files = Inputs(spark, data_dir).table("tweet_files").dropna(subset="csv_text")
    if files.isEmpty():
        return feeds.parse_post_records(read_records(spark, {}))
    for batch_df in _split_into_batches(files, _to_unix_seconds("arrived_at"), target):
        target.catch_up(
            stream_inbox(spark, unpack_files(batch_df, f"{target.folder}/inbox"))
        )
    return target.read()


def stream_prepare_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally label, deduplicate and tokenize posts as tweets arrive."""
    inputs = Inputs(spark, data_dir)
    folder = output_dir or make_unique_path(spark, "stream_prepare_posts")
    word_lists = inputs.table("stop_words"), inputs.table("lexicon")
    return _backfill_tweets(inputs, feeds.PreparedPostTable(spark, folder, *word_lists))


def stream_sentiment_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain post counts by corpus, sentiment and event-time hour, including late arrivals."""
    inputs = Inputs(spark, data_dir)
    folder = output_dir or make_unique_path(spark, "stream_sentiment_hourly")
    target = feeds.HourlySentimentTable(spark, folder, inputs.table("lexicon"))
    return _backfill_tweets(inputs, target)


def stream_term_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update term counts, document frequencies and IDF weights as tweets arrive."""
    inputs = Inputs(spark, data_dir)
    folder = output_dir or make_unique_path(spark, "stream_term_statistics")
    target = feeds.TermStatisticsTable(spark, folder, inputs.table("stop_words"))
    return _backfill_tweets(inputs, target)


def stream_classify_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming post once with its corpus's saved classifier."""
    inputs = Inputs(spark, data_dir)
    folder = output_dir or make_unique_path(spark, "stream_classify_posts")
    weights = scoring.term_weights(
        inputs.table("saved_classifier"), inputs.table("saved_terms")
    )
    target = feeds.PredictionTable(spark, folder, inputs.table("stop_words"), weights)
    return _backfill_tweets(inputs, target)


def stream_topic_prevalence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update topic shares and the invalid mixture count as mixtures are logged."""
    folder = output_dir or make_unique_path(spark, "stream_topic_prevalence")
    target = feeds.TopicPrevalenceTable(spark, folder)
    return _backfill_table(
        Inputs(spark, data_dir), "logged_mixtures", col("doc_id"), target
    )


def stream_topic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the saved five-topic models on incoming tweets and return the topic-term matrices."""
    inputs = Inputs(spark, data_dir)
    folder = output_dir or make_unique_path(spark, "stream_topic_model")
    saved_topics, vocabulary = inputs.saved_model(DEFAULT_TOPICS)
    target = feeds.TopicModelTable(
        spark,
        folder,
        inputs.table("stop_words"),
        stage(vocabulary),
        saved_topics,
        DEFAULT_TOPICS,
    )
    latest_topics = diagnostics.normalize_topics(_backfill_tweets(inputs, target))
    terms = diagnostics.explode_topic_terms(
        features.lookup_terms(latest_topics, target.vocabulary)
    )
    return terms.select(*TOPIC_KEY, "term_id", "term", "weight", "prob")


def _backfill_tweets(inputs: Inputs, target: feeds.StreamingTable) -> DataFrame:
    return _backfill_table(inputs, "tweets", _to_unix_seconds("collected_at"), target)


def _backfill_table(
    inputs: Inputs, table_name: str, arrival_col: Column, target: feeds.StreamingTable
) -> DataFrame:
    inbox = f"{target.folder}/inbox"
    reader = inputs.spark.readStream.schema(SCHEMAS[table_name]).options(**ANY_FILE_AGE)
    for batch_df in _split_into_batches(inputs.table(table_name), arrival_col, target):
        ensure_parallelism(batch_df).write.mode("append").parquet(inbox)
        target.catch_up(reader.parquet(inbox))
    return target.read()


def _to_unix_seconds(timestamp_col: str) -> Column:
    return unix_seconds(col(timestamp_col).cast("timestamp"))


def _split_into_batches(
    history: DataFrame, arrival_col: Column, target: feeds.StreamingTable
) -> Iterator[DataFrame]:
    """Yield similarly sized batches by ``arrival_col``, a number that increases with arrival time.

    Yields nothing if the data was already backfilled, based on a fingerprint of its IDs and times.
    """
    quantiles = [i / BACKFILL_BATCHES for i in range(1, BACKFILL_BATCHES)]
    checksum_expr = F.sum(
        xxhash64(history.columns[0], arrival_col).cast("decimal(38,0)")
    )
    boundaries, checksum = history.agg(
        percentile_approx(arrival_col, quantiles, 100), checksum_expr
    ).first()
    marker_folder = f"{target.folder}/delivered"
    fingerprint = int(checksum or 0)
    if fingerprint in list_committed_partitions(target.spark, marker_folder, "history"):
        return
    remaining = history
    for boundary in sorted(set(boundaries or [])):
        yield remaining.filter(arrival_col <= boundary)
        remaining = history.filter(arrival_col > boundary)
    yield remaining
    mark_committed(target.spark, f"{marker_folder}/history={fingerprint}")
