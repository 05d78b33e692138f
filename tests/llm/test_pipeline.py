"""Tests for the corpus pipeline. All toxic text and benchmark items are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, prose, make_dirty_table
from undertone.llm.tables import SCHEMAS, read_table
from undertone.llm.token_store import TokenStore
from undertone.sources.storage import stage

TEXTS = {
    "clean": [*map(prose, range(120)), prose("long", 4000), *EDGE_CASE_TEXTS[3:], None],
    "toxic": [f"{prose(-n)} You idiot, you scum." for n in range(1, 31)],
    "copy": [prose(0), prose("long", 4000) + " More.", "", " "],
    "leak": [f"{prose('host')}\n{prose('item', 3)}"],
}
TEXT_CATEGORIES = [category for category, texts in TEXTS.items() for _ in texts]


def write_tables(spark, output_dir, **rows_by_table):
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(rows_by_table.get(name, []), SCHEMAS[name])
        df.coalesce(1).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = sum(TEXTS.values(), [])
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, None, [None, "a", "b"][n % 3], None)
            for n, text in enumerate(texts)
        ],
        labels=[
            (n, None, int(category == "toxic"))
            for n, category in enumerate(TEXT_CATEGORIES)
        ],
        benchmark=[(0, prose("item", 3)), (None, None)],
    )


def test_each_stage_drops_only_its_target_rows_from_dirty_input(spark, data_dir):
    docs = make_dirty_table(read_table(spark, data_dir, "documents"))
    input_rows = {*docs.collect()}
    for (_, stage_fn), dropped in zip(
        corpus_pipeline.STAGES, ["toxic", "copy", "leak"]
    ):
        filtered_df = stage(stage_fn(spark, docs, data_dir))
        assert (
            filtered_df.dtypes == docs.dtypes and {*filtered_df.collect()} <= input_rows
        )
        expected_ids = {
            n for n, category in enumerate(TEXT_CATEGORIES) if category != dropped
        }
        assert {row.doc_id for row in filtered_df.collect()} - {None} == expected_ids

    mixed_df = stage(corpus_pipeline.mix_sources(spark, docs, data_dir))
    assert mixed_df.dtypes == docs.dtypes and {*mixed_df.collect()} <= input_rows
    assert set(
        Counter(row.doc_id for row in mixed_df.where("source = 'a'").collect()).values()
    ) == {3}


def test_token_store_matches_mixed_clean_documents(spark, data_dir, tmp_path):
    result = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).orderBy("start").toPandas()
    )
    clean_df = read_table(spark, data_dir, "documents").where(
        col("doc_id") < len(TEXTS["clean"])
    )
    mixed_df = corpus_pipeline.mix_sources(spark, clean_df, data_dir)
    assert result.doc_id.tolist() == sorted(row.doc_id for row in mixed_df.collect())
    assert (
        result.n_tokens.cumsum() - result.n_tokens
    ).tolist() == result.start.tolist()
    assert TokenStore(spark, str(tmp_path)).documents().count() == len(result)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
