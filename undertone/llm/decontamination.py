"""Detect benchmark contamination in training documents with BM25 retrieval and n-gram overlap."""

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    lit,
    log,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from undertone.llm.tables import deduplicate_by_id, exclude_ids, working_space
from undertone.llm.tasks import leaks
from undertone.llm.tasks.wand import CollectionStats
from undertone.llm.text import sanitize_utf8, split_sentences
from undertone.operators.lookups import join_lookup
from undertone.sources.storage import stage


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for flagging a passage as a leak of a benchmark item.

    The passage's BM25 score, normalized by the item's score against itself, must reach
    ``min_score``. Shared n-grams of ``ngram`` words must then cover ``min_question_overlap`` of
    the question, or ``min_overlap`` of the question and answer combined. In both cases they must
    cover at least ``min_words`` words, since shorter matches are indistinguishable from ordinary
    text. Each broadcast index shard holds about ``index_words`` words of benchmark items.
    """

    min_score: float = 0.4
    ngram: int = 4
    min_question_overlap: float = 0.8
    min_overlap: float = 0.5
    min_words: int = 6
    index_words: int = 500_000


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Parse texts into ``(item_id, question, answer)``, using the last sentence as the answer.

    A single-sentence text becomes a question with a null answer.
    """
    n_question_sentences = greatest(size("sentences") - 1, lit(1))
    return benchmark.select(
        "item_id", split_sentences("text").alias("sentences")
    ).select(
        "item_id",
        array_join(F.slice("sentences", 1, n_question_sentences), "").alias("question"),
        get("sentences", n_question_sentences).alias("answer"),
    )


def find_leaks(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and leaked item from ``items(item_id, question, answer)``.

    Each passage is queried against a BM25 index of the items using block-max WAND, and all items
    above the threshold are verified. Matching ignores case, punctuation and whitespace. Texts are
    not shuffled; a benchmark too large for one index takes several passes, with the same results.

    The output has ``doc_id``, ``item_id``, the ``first_word`` and ``score`` of the best passage,
    and the ratios ``question_overlap``, ``answer_overlap`` and ``overlap`` (both combined). Null
    texts, questions and answers are treated as empty, duplicate items count once, and document
    ids are handled by ``deduplicate_by_id``.
    """
    spark = documents.sparkSession
    schema = from_arrow_schema(leaks.MATCHES_SCHEMA)
    texts = deduplicate_by_id(documents.select("doc_id", "text")).select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    with working_space(spark) as persist_result:
        hashed = stage(
            _hash_items(items).where(col("length") >= max(settings.min_words, 1))
        )
        n_entries = F.sum(F.ceil(col("length") / leaks.ENTRY_WORDS))
        n_items, n_words, n_entries = hashed.agg(
            count("*"), F.sum("length"), n_entries
        ).first()
        idf = stage(_compute_idf(hashed, n_items))
        shard_matches = [
            spark.createDataFrame(leaks.MATCHES_SCHEMA.empty_table(), schema)
        ]
        for shard in range(n_shards := ceil((n_words or 0) / settings.index_words)):
            shard_items = hashed.where(pmod("item", lit(n_shards)) == shard)
            if index := _index(shard_items, idf, n_words / n_entries, settings.ngram):
                search = partial(index.matches, settings.min_score)
                shard_matches.append(stage(texts.mapInArrow(search, schema)))
        item_lookup = hashed.select("item", "item_id", "length")
        matches = join_lookup(
            reduce(DataFrame.union, shard_matches), item_lookup, ["item"]
        )
        verified = matches.where(
            (col("question_overlap") >= settings.min_question_overlap)
            | (col("overlap") >= settings.min_overlap)
        ).where(F.round(col("overlap") * col("length")) >= settings.min_words)
        return persist_result(verified.select("doc_id", "item_id", *schema.names[2:]))


def build_leak_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, ``item_ids`` and max score and overlaps per ``doc_id``."""
    metric_cols = ["score", "question_overlap", "answer_overlap"]
    summary = matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in metric_cols),
    )
    doc_ids = documents.select("doc_id").dropna().distinct()
    return doc_ids.join(summary, "doc_id", "left").select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        *(coalesce(name, lit(0.0)).alias(name) for name in metric_cols),
    )


def decontaminate(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents that leak a benchmark item, preserving all columns.

    Nulls and duplicates are handled as in ``find_leaks``.
    """
    deduplicated = deduplicate_by_id(documents)
    return exclude_ids(deduplicated, find_leaks(deduplicated, items, settings))


def _hash_items(items: DataFrame) -> DataFrame:
    hash_words = arrow_udf(leaks.word_hashes, "array<long>")
    return (
        items.select(
            "item_id",
            *(sanitize_utf8(name).alias(name) for name in ("question", "answer")),
        )
        .distinct()
        .withColumn("item", xxhash64("item_id", "question", "answer"))
        .withColumns(
            {"question": hash_words("question"), "answer": hash_words("answer")}
        )
        .withColumn("length", size("question") + size("answer"))
    )


def _terms(hashed: DataFrame) -> DataFrame:
    return hashed.select(explode(array_union("question", "answer")).alias("term"))


def _compute_idf(hashed: DataFrame, n_items: int) -> DataFrame:
    idf = log((n_items + 1) / (count("*") + 0.5))
    return _terms(hashed).groupBy("term").agg(idf.alias("idf"))


def _index(
    shard_items: DataFrame, idf: DataFrame, mean_length: float, ngram: int
) -> leaks.ItemIndex | None:
    """Index one bounded shard of items using global statistics; return None if it is empty."""
    items = shard_items.select("item", "question", "answer").toArrow().sort_by("item")
    weights = idf.join(_terms(shard_items).distinct(), "term").toArrow()
    terms, order = np.unique(
        weights["term"].to_numpy().view(np.uint64), return_index=True
    )
    statistics = CollectionStats(terms, weights["idf"].to_numpy()[order], mean_length)
    return leaks.ItemIndex(items, statistics, ngram) if len(items) else None
