"""Passage deduplication using sliding windows of sentences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    explode,
    flatten,
    get,
    lit,
    lower,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from undertone.llm.groups import join_summary, merge_intervals, summarize_groups
from undertone.llm.tables import deduplicate_by_id, working_space
from undertone.llm.text import split_sentences, word_count
from undertone.operators.lookups import broadcast_if_small
from undertone.sources.storage import stage

# Two hashes give a 96-bit key, making collisions unlikely even across trillions of spans.
_SPAN_KEY = ["span_hash", "span_check"]
_WHITE_SPACE = " \t\n\v\f\r"


def remove_repeated_sentences(
    documents: DataFrame, span_sentences: int = 4, long_span_words: int = 30
) -> DataFrame:
    """Remove sentences covered by a duplicate span, keeping each span's first occurrence.

    A span is any run of ``span_sentences`` consecutive sentences. Shorter runs also qualify if
    they have at least ``long_span_words`` words, to catch passages of a few long sentences. The
    defaults preserve boilerplate made of a few short sentences. Sentences are lowercased and
    trimmed for comparison. Occurrences are ordered by ``doc_id``, then by position.

    Returns ``doc_id``, ``n_sentences``, ``n_removed``, the merged ``removed`` ranges as 0-based
    ``(start, end)`` sentence indices with exclusive ends, and the remaining ``text``. Retained
    sentences and texts too short for a span are unchanged. Null text is treated as empty, text is
    never truncated, and ids follow ``deduplicate_by_id``.
    """
    if min(span_sentences, long_span_words) < 1:
        raise ValueError("span_sentences and long_span_words must be 1 or more.")
    unique_docs = deduplicate_by_id(documents.select("doc_id", "text"))
    with working_space(documents.sparkSession) as stage_result:
        spans = stage(_extract_spans(unique_docs, span_sentences, long_span_words))
        removals = stage_result(
            merge_intervals(_find_duplicate_spans(spans), "doc_id", "removed")
        )

    removed_indices = flatten(
        transform("removed", lambda span: sequence(span.start, span.end - 1))
    )
    retained_indices = array_except(
        sequence(lit(0), size("sentences") - 1), removed_indices
    )
    retained_text = array_join(
        transform(retained_indices, lambda index: get("sentences", index)), ""
    )
    return (
        unique_docs.join(broadcast_if_small(removals), "doc_id", "left")
        .select(
            "doc_id",
            split_sentences("text").alias("sentences"),
            coalesce("removed", array()).alias("removed"),
        )
        .select(
            "doc_id",
            size("sentences").cast("long").alias("n_sentences"),
            size(removed_indices).cast("long").alias("n_removed"),
            "removed",
            when(size("removed") > 0, retained_text)
            .otherwise(array_join("sentences", ""))
            .alias("text"),
        )
    )


def _extract_spans(
    documents: DataFrame, span_sentences: int, long_span_words: int
) -> DataFrame:
    """Return every span with its hashes and its ``[start, end)`` sentence range."""

    def hash_sentence(sentence: Column) -> Column:
        return xxhash64(btrim(sentence, lit(_WHITE_SPACE)))

    start, length = col("start"), col("length")
    n_words = sum(
        when(length > n, get("words", start + n)).otherwise(0)
        for n in range(span_sentences)
    )
    sentence_hashes = F.slice("hashes", start + 1, length)
    return (
        documents.select("doc_id", split_sentences(lower("text")).alias("sentences"))
        .select(
            "doc_id",
            transform("sentences", hash_sentence).alias("hashes"),
            transform("sentences", word_count).alias("words"),
        )
        .select("*", posexplode_outer("hashes").alias("start", "hash"))
        .withColumn("length", explode(sequence(lit(1), lit(span_sentences))))
        .filter(start + length <= size("hashes"))
        .filter((length == span_sentences) | (n_words >= long_span_words))
        .select(
            xxhash64(sentence_hashes).alias("span_hash"),
            F.hash(sentence_hashes).alias("span_check"),
            "doc_id",
            "start",
            (start + length).alias("end"),
        )
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    first_doc = F.min("doc_id").alias("first_doc")
    duplicate_groups = summarize_groups(spans, _SPAN_KEY, "doc_id", first_doc).filter(
        "n_rows > 1"
    )
    earliest_start = F.min("start").over(Window.partitionBy("doc_id", *_SPAN_KEY))
    return (
        join_summary(spans, stage(duplicate_groups), _SPAN_KEY, "doc_id")
        .repartition("doc_id")
        .withColumn("earliest", earliest_start)
        .filter("doc_id > first_doc OR start > earliest")
        .select("doc_id", "start", "end")
    )
