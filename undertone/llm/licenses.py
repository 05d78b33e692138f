"""Detect license notices using a positional index of their rarest words, entirely in the JVM."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    greatest,
    lit,
    log,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    split,
    transform,
    when,
)

from undertone.llm.license_templates import TEMPLATES, Template
from undertone.llm.tables import deduplicate_by_id
from undertone.llm.text import ALPHANUMERIC_WORD_PATTERN, extract_lowercase_words
from undertone.operators.lookups import join_lookup
from undertone.sources.storage import stage

_TEMPLATE_TYPE = (
    "array<struct<label:string,text:string,key_phrases:array<string>,base:boolean>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    n_rare_words: int = 12,
    min_score: float = 0.5,
) -> DataFrame:
    """Report the licenses that each document names or quotes.

    The index stores the offsets of each template's ``n_rare_words`` words with the highest IDF in
    the corpus. Each index hit in a document implies a candidate start position for its template.
    A candidate matches if its hits cover at least ``min_score`` of the template's indexed IDF and
    all key phrases occur there. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased, so line breaks and comment markers are ignored.

    Returns ``doc_id``, ``n_words``, the number of base template matches ``n_base``, their first
    and last start positions ``first_word`` and ``last_word`` (0-based; null if none), the sorted,
    comma-separated ``base_labels`` and ``labels``, and the best match's ``score`` (0 if none).
    Null text is treated as empty, text is never truncated, and ids follow ``deduplicate_by_id``.
    """
    catalogue = _build_template_catalogue(documents.sparkSession, templates)
    vocabulary = _collect_distinct_words(catalogue.select(explode("words")))
    masked_docs = stage(
        _mask_non_license_words(
            deduplicate_by_id(documents.select("doc_id", "text")), vocabulary
        )
    )
    postings = stage(_build_rare_word_postings(catalogue, masked_docs, n_rare_words))
    base_start = when(col("base"), col("start")).cast("long")
    match_summary = (
        _match_templates(masked_docs, postings)
        .filter(col("score") >= min_score)
        .groupBy("doc_id")
        .agg(
            count_if("base").alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _concat_distinct_labels(when(col("base"), col("label"))).alias(
                "base_labels"
            ),
            _concat_distinct_labels(col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    report = masked_docs.select("doc_id", "n_words").join(
        match_summary, "doc_id", "left"
    )
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Tokenize the templates into a DataFrame.

    ``slack`` is the position tolerance for key phrases: half the number of words outside them.
    """
    template_array = from_json(
        lit(json.dumps(list(map(asdict, templates)))), _TEMPLATE_TYPE
    )
    phrases = transform(
        "entry.key_phrases",
        lambda text: extract_lowercase_words(text, ALPHANUMERIC_WORD_PATTERN),
    )
    n_non_phrase_words = greatest(size("words") - size(flatten("phrases")), lit(0))
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(template_array).alias("template", "entry"))
        .select(
            "template",
            "entry.label",
            "entry.base",
            extract_lowercase_words("entry.text", ALPHANUMERIC_WORD_PATTERN).alias(
                "words"
            ),
            phrases.alias("phrases"),
        )
        .withColumn("slack", (n_non_phrase_words / 2).cast("int"))
        .withColumn("phrases", array_join(transform("phrases", _join_padded), "|"))
    )


def _mask_non_license_words(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Blank out words not in ``vocabulary`` to shrink each text while preserving word positions."""
    words = extract_lowercase_words("text", ALPHANUMERIC_WORD_PATTERN)
    masked_words = transform(
        words, lambda word: when(word.isin(vocabulary), word).otherwise("")
    )
    return documents.select("doc_id", masked_words.alias("words")).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        array_distinct(array_remove("words", "")).alias("present"),
        array_join("words", " ").alias("outline"),
    )


def _build_rare_word_postings(
    catalogue: DataFrame, masked_docs: DataFrame, n_rare_words: int
) -> DataFrame:
    """Return each template's rarest words with their ``offset`` and normalized IDF (``share``)."""
    doc_frequencies = (
        masked_docs.select(explode("present").alias("word")).groupBy("word").count()
    )
    template_window = Window.partitionBy("template")
    return (
        catalogue.select("*", posexplode("words").alias("offset", "word"))
        .join(doc_frequencies, "word", "left")
        .withColumn(
            "idf", log((masked_docs.count() + 1) / (coalesce("count", lit(0)) + 0.5))
        )
        .withColumn(
            "rank", row_number().over(template_window.orderBy(desc("idf"), "offset"))
        )
        .filter(col("rank") <= n_rare_words)
        .withColumn("share", col("idf") / F.sum("idf").over(template_window))
        .withColumn("length", size("words"))
        .drop("words", "count", "idf", "rank")
    )


def _match_templates(masked_docs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the ``start`` and ``score`` of each candidate match that contains all key phrases.

    Each hit carries only its surrounding words, and hits missing a key phrase are filtered out
    before the shuffle.
    """
    indexed_words = _collect_distinct_words(postings.select("word"))
    context_radius = postings.agg(F.max(col("length") + col("slack"))).first()[0] or 0
    context_start = greatest(col("position") - context_radius, lit(0))
    hits = (
        masked_docs.filter(exists("present", lambda word: word.isin(indexed_words)))
        .select("doc_id", split("outline", " ").alias("words"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .filter(col("word").isin(indexed_words))
        .withColumn("words", F.slice("words", context_start + 1, 2 * context_radius))
    )
    search_start = greatest(col("start") - col("slack"), lit(0))
    search_end = col("start") + col("length") + col("slack")
    candidate_text = _join_padded(
        F.slice("words", search_start - context_start + 1, search_end - search_start)
    )
    return (
        join_lookup(hits, postings, ["word"])
        .withColumn("start", col("position") - col("offset"))
        .filter(
            forall(
                split("phrases", r"\|"), lambda phrase: candidate_text.contains(phrase)
            )
        )
        .groupBy("doc_id", "template", "label", "base", "start")
        .agg(F.round(F.sum("share"), 9).alias("score"))
    )


def _collect_distinct_words(template_words: DataFrame) -> list[str]:
    return sorted({word for (word,) in template_words.collect()})


def _join_padded(words: Column) -> Column:
    return concat(lit(" "), array_join(words, " "), lit(" "))


def _concat_distinct_labels(label: Column) -> Column:
    return array_join(sort_array(collect_set(label)), ",")
