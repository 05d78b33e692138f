"""Entry points that run each operator with production settings on a folder of input tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from undertone.llm.decontamination import (
    find_leaks,
    parse_benchmark_items,
    build_leak_report,
)
from undertone.llm.embedding_dedup import embedding_components
from undertone.llm.licenses import scan_licenses
from undertone.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from undertone.llm.quality import fit_quality
from undertone.llm.sentence_dedup import remove_repeated_sentences
from undertone.llm.simhash import simhash_components
from undertone.llm.suffix_dedup import remove_repeated_bytes
from undertone.llm.tables import read_table
from undertone.llm.token_store import SMALL_BATCH_CONF, ids_crc32, write_tokens
from undertone.llm.toxicity import ToxicityModel, fit_toxicity
from undertone.session import default_settings
from undertone.sources.storage import create_scratch_folder, stage
from undertone.sources.tables import ensure_parallelism

# Labels held out from training, as (number of folds, holdout fold index).
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (4, 2)
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes."""
    return scan_licenses(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on two thirds of the labels."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(*QUALITY_HOLDOUT)
    model = fit_quality(
        documents, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _build_predictions(
        documents, held_out, model.score("text"), QUALITY_THRESHOLD
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights and count the words sampled from each document."""
    usage = build_weighted_mix(_read_documents(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and summarize removed and kept bytes per document."""
    span_lengths = transform(
        "removed", lambda span: (span.end - span.start).cast("long")
    )
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        aggregate(span_lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans from the documents, keeping the first occurrence."""
    return remove_repeated_sentences(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a classifier trained on three quarters of the labels."""
    score = train_toxicity_model(spark, data_dir).score("text")
    return _build_predictions(
        _read_documents(spark, data_dir),
        _in_fold(*TOXICITY_HOLDOUT),
        score,
        TOXICITY_THRESHOLD,
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    components = simhash_components(_read_documents(spark, data_dir))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def token_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every document's token ids, then read them back to report offsets and checksums."""
    return write_and_digest_tokens(read_table(spark, data_dir, "documents"), output_dir)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items quoted in each document."""
    items = parse_benchmark_items(read_table(spark, data_dir, "benchmark"))
    documents = _read_documents(spark, data_dir)
    return build_leak_report(documents, find_leaks(documents, items))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on a folder's documents, excluding held-out labels."""
    labels = _read_training_labels(spark, folder, "toxic", _in_fold(*TOXICITY_HOLDOUT))
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def build_weighted_mix(documents: DataFrame) -> MixPlan:
    """Plan a corpus-sized mixture with cyclic source weights 5, 2, 1 and at most three epochs."""
    return mix_sources(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def write_and_digest_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Without ``output_dir``, the store is temporary and lasts until the application exits.
    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_path = output_dir or create_scratch_folder(documents.sparkSession, "tokens")
    tokenized_docs = write_tokens(
        documents, output_path, tokenizer_path, EOS_TOKEN_ID
    ).documents()
    with default_settings(documents.sparkSession, SMALL_BATCH_CONF):
        return stage(
            tokenized_docs.withColumn("ids_crc32", ids_crc32("ids")).drop("ids")
        )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _in_fold(folds: int, fold_index: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold_index


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(name).alias("label"))


def _build_predictions(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
