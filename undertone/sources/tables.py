"""The input tables: one Parquet file or folder per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

SCHEMAS = {
    "tweets": (
        "doc_id bigint, corpus string, tweet_id bigint, user_id bigint, created_at timestamp_ntz,"
        " tweet string, likes bigint, retweet_count bigint, app string, user_location string,"
        " collected_at timestamp_ntz"
    ),
    "tweet_files": (
        "file_id bigint, corpus string, file_name string, arrived_at timestamp_ntz, csv_text string"
    ),
    "lexicon": "word string, polarity decimal(4,3), intensity decimal(4,3)",
    "stop_words": "list_name string, word string",
    "saved_terms": "term_id bigint, corpus string, term string, idf double",
    "saved_topics": "term_id bigint, corpus string, k int, weights array<double>",
    "saved_classifier": "corpus string, sentiment string, term_id bigint, coefficient double",
    "logged_mixtures": (
        "doc_id bigint, corpus string, k int, logged_length int, mixture array<double>"
    ),
    "logged_scores": (
        "doc_id bigint, corpus string, feature_set string, grid_point int, fold int,"
        " sentiment_index int, probability array<double>"
    ),
}

# By default, the file stream source skips files over a week older than the latest file it has seen.
ANY_FILE_AGE = {"maxFileAge": "1000000d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its splits would leave at least half of them idle.

    An input with enough splits is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    parallelism = df.rdd.getNumPartitions()
    if num_cores / 2 < parallelism <= 2 * num_cores:
        # A Parquet row group spanning several splits is read by only one, leaving the others empty.
        row_counts = [
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        ]
        parallelism = sum(row_counts) / max(row_counts, default=1)
    return df.repartition(num_cores) if parallelism <= num_cores / 2 else df
