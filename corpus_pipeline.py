"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the schema
and column values of ``docs``, including any extra columns. Null text is treated as empty, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from undertone.llm import queries
from undertone.llm.decontamination import decontaminate, parse_benchmark_items
from undertone.llm.simhash import simhash_components
from undertone.llm.tables import (
    deduplicate_by_id,
    read_table,
    exclude_ids,
    working_space,
)
from undertone.sources.storage import create_scratch_folder
from undertone.sources.tables import ensure_parallelism


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on ``labels``. Rows are scored on text alone."""
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).score("text")
        < queries.TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash component, with the lowest ``doc_id``. Null ids are dropped."""
    deduped_df = deduplicate_by_id(docs)
    return exclude_ids(
        deduped_df, simhash_components(deduped_df).filter("doc_id != component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item. Also deduplicates by id and drops null ids."""
    return decontaminate(
        docs, parse_benchmark_items(read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each one zero to three times.

    Text is never truncated, and repeated rows keep their ``doc_id``. Documents with no words or a
    null id are excluded.
    """
    return queries.build_weighted_mix(docs).repeat(docs)


def store_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids for every row with a non-null id, including duplicates.

    Returns a summary computed by reading the stored tokens back.
    """
    return queries.write_and_digest_tokens(docs, output_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    The token store is written to ``output_dir`` if given, otherwise to a temporary directory that
    lasts until the application ends.
    """
    *filter_stages, (_, output_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    token_dir = output_dir or create_scratch_folder(spark, "tokens")
    with working_space(spark) as materialize_result:
        for _, stage_fn in filter_stages:
            with working_space(spark) as materialize:
                docs = materialize(stage_fn(spark, ensure_parallelism(docs), sf_dir))
        return materialize_result(output_stage(spark, docs, sf_dir, token_dir))
