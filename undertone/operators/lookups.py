"""Lookup joins and word lookups against small tables.

Each operator measures the lookup table first. It broadcasts the table if it is small enough,
and otherwise falls back to an equivalent shuffle join.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from undertone.columns import POST_KEY, quoted
from undertone.sources.storage import stage

# Broadcasting terms or models avoids a skewed shuffle; for posts it only avoids a balanced one.
MAX_BROADCAST_BYTES = 256 * 2**20
MAX_SMALL_SIDE_BYTES = 32 * 2**20
MAX_INLINE_WORDS = 50_000
SALT_BUCKETS = 32
BUCKETS_PER_WORD = 2
# A post delivered more times than this is a hot key and is salted across several join tasks.
HOT_DELIVERIES = 100_000

_ROW_OVERHEAD_BYTES = 48

WordLookup = tuple[DataFrame, Callable[[Column], Column]]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: str = "doc_id",
) -> DataFrame:
    """Inner, left or semi join to a lookup table of terms or corpora on skewed keys.

    Falls back to ``join_salted`` if ``lookup`` is too large to broadcast. ``lookup`` is evaluated
    twice, so stage it if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return join_salted(df, lookup, on, how, salt_by)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: str = "doc_id",
) -> DataFrame:
    """Salt ``df`` by the hash of ``salt_by`` and join it to ``lookup``, replicated per salt."""
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(SALT_BUCKETS)))
    replicas = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted.join(replicas, [*on, "_salt"], how).drop("_salt")


def join_shuffled(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join term or post tables on unskewed keys, collecting neither to the driver.

    Spark estimates a table's size from its compressed files, so it would otherwise broadcast a
    whole vocabulary, building a hash table many times that size on the driver.
    """
    return df.join(lookup.hint("merge"), list(on), how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast one side of an unskewed join if it is small, to avoid shuffling the other."""
    return broadcast(df) if _measure_bytes(df) <= MAX_SMALL_SIDE_BYTES else df


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a table of terms or corpora and return whether it is small enough to broadcast."""
    return _measure_bytes(df) <= MAX_BROADCAST_BYTES


def _measure_bytes(df: DataFrame) -> int:
    """Estimate in-memory size. Supports numbers, strings, and arrays of numbers or their structs."""
    row_bytes = " + ".join(map(_field_bytes_sql, df.schema.fields))
    return df.selectExpr(f"sum({_ROW_OVERHEAD_BYTES}L + {row_bytes})").first()[0] or 0


def _field_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"16 + coalesce(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        element_bytes = (
            8 * (len(element_type) + 2) if isinstance(element_type, StructType) else 8
        )
        return f"24 + {element_bytes} * coalesce(array_size({quoted(field.name)}), 0)"
    return "8"


def build_word_membership_lookup(
    posts: DataFrame, words: Column, lookup: DataFrame
) -> WordLookup:
    """Build a membership test for elements of the ``words`` array against ``lookup(word)``.

    Returns the posts, possibly with a helper column, and a predicate to use on that DataFrame.
    """
    inline_rows = _collect_if_small(lookup)
    if inline_rows is not None:
        values = sorted({row.word for row in inline_rows})
        return posts, lambda word: word.isin(values)
    joined, get_entry = _join_entries(
        posts, words, lookup.withColumn("entry", lit(True))
    )
    return joined, lambda word: get_entry(word).isNotNull()


def build_word_entry_lookup(
    posts: DataFrame, words: Column, lookup: DataFrame
) -> WordLookup:
    """Build a lookup for elements of ``words`` in ``lookup(word, entry)``; entries are structs.

    Returns the posts, possibly with a helper column, and a function mapping a word to its entry or
    null. Map lookups in Spark are linear scans, so the table is inlined as many small maps,
    bucketed by word hash.
    """
    inline_rows = _collect_if_small(
        lookup.select(F.hash("word"), "word", to_json("entry"))
    )
    if inline_rows is None:
        return _join_entries(posts, words, lookup)
    buckets = [{} for _ in range(BUCKETS_PER_WORD * len(inline_rows) + 1)]
    for word_hash, word, entry in inline_rows:
        buckets[word_hash % len(buckets)][word] = json.loads(entry)
    schema = ArrayType(MapType(StringType(), lookup.schema["entry"].dataType))
    maps = from_json(lit(json.dumps(buckets)), schema)

    def get_entry(word: Column) -> Column:
        return try_element_at(get(maps, pmod(F.hash(word), lit(len(buckets)))), word)

    return posts, get_entry


def fits_inline(words: DataFrame) -> bool:
    """Return whether a word list can be inlined without a join, as streaming queries require."""
    return _collect_if_small(words.select(lit(0))) is not None


def _collect_if_small(df: DataFrame) -> list[Row] | None:
    rows = df.take(MAX_INLINE_WORDS + 1)
    return rows if len(rows) <= MAX_INLINE_WORDS else None


def _join_entries(posts: DataFrame, words: Column, lookup: DataFrame) -> WordLookup:
    if posts.isStreaming:
        raise ValueError(
            "A long word list needs a join: apply it in foreachBatch, as feeds do."
        )
    post_words = posts.select(*POST_KEY, explode(array_distinct(words)).alias("word"))
    entries = (
        join_lookup(post_words, lookup, ["word"])
        .groupBy(*POST_KEY)
        .agg(map_from_entries(collect_set(struct("word", "entry"))).alias("_entries"))
    )
    return _salted_join_on_post(posts, entries), lambda word: try_element_at(
        "_entries", word
    )


def _salted_join_on_post(posts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on the post key, salting hot keys by partition id as their rows are identical."""
    hot_keys = stage(
        posts.groupBy(*POST_KEY)
        .count()
        .filter(col("count") > HOT_DELIVERIES)
        .select(*POST_KEY, lit(SALT_BUCKETS).alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_lookup(df, hot_keys, POST_KEY, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    replicas = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    salted_posts = add_salt(posts, spark_partition_id() % n_salts)
    return salted_posts.join(replicas, [*POST_KEY, "_salt"], "left").drop("_salt")
