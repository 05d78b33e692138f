"""Term statistics, vocabularies and sparse feature vectors of tokenized posts.

A *vocabulary* is a table with ``corpus``, ``term``, ``term_id`` and ``idf``. A *vector* is a row
with ``vector_size``, ascending ``term_ids`` and their ``weights``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    inline_outer,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from undertone.columns import POST_KEY, TERM_KEY
from undertone.functions.text import bag_of_words
from undertone.operators.lookups import (
    fits_broadcast,
    join_lookup,
    join_salted,
    join_shuffled,
)
from undertone.operators.ranking import top_n
from undertone.sources.storage import write_shared_table, stage
from undertone.tasks.vectors import count_terms

VOCABULARY_SIZE = 262_144


def term_frequencies(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each token's occurrences as ``term_count``, grouped by corpus and ``by``."""
    return (
        posts.select(
            "corpus", *by, explode(_prevent_inferred_filter("tokens")).alias("term")
        )
        .groupBy("corpus", *by, "term")
        .agg(count("*").alias("term_count"))
    )


def _prevent_inferred_filter(array_col: str) -> Column:
    """Wrap an array column for explode, so Spark does not recompute it in an inferred filter."""
    return coalesce(array_col, array())


def term_statistics(posts: DataFrame) -> DataFrame:
    """Compute ``term_count`` (occurrences) and ``doc_freq`` (posts) per corpus and term."""
    # Append each post's distinct tokens to its tokens, so one aggregation computes both counts.
    exploded = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "place", "term"
    )
    is_token = col("place") < col("length")
    return (
        posts.select("corpus", _prevent_inferred_filter("tokens").alias("tokens"))
        .withColumn("length", array_size("tokens"))
        .select("corpus", "length", exploded)
        .groupBy(*TERM_KEY)
        .agg(
            count_if(is_token).alias("term_count"),
            count_if(~is_token).alias("doc_freq"),
        )
    )


def build_vocabulary(term_counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Keep each corpus's ``size`` most frequent terms and assign a zero-based ``term_id``.

    Ties are broken by code point, so the ids do not depend on the input partitioning.
    """
    ranked = top_n(term_counts, ["corpus"], [desc("term_count"), "term"], size)
    return ranked.withColumn("term_id", col("rank") - 1).drop("rank")


def inverse_doc_frequency(n_posts: Column, doc_freq: Column) -> Column:
    """Return the smoothed IDF weight, which is 0 for a term that occurs in every post."""
    return log((n_posts + 1) / (doc_freq + 1))


def fit_vocabulary(
    posts: DataFrame, size: int = VOCABULARY_SIZE, min_doc_freq: int = 1
) -> DataFrame:
    """Fit and stage each corpus's vocabulary. ``n_posts`` includes posts without tokens."""
    term_stats = term_statistics(posts).where(col("doc_freq") >= min_doc_freq)
    corpus_sizes = posts.groupBy("corpus").agg(count("*").alias("n_posts"))
    return stage(
        join_salted(
            build_vocabulary(term_stats, size),
            corpus_sizes,
            ["corpus"],
            salt_by="term_id",
        )
        .select("corpus", "term_id", "term", "term_count", "n_posts", "doc_freq")
        .withColumn("idf", inverse_doc_frequency(col("n_posts"), col("doc_freq")))
    )


def compute_tfidf(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``term``, ``term_id``, ``tf`` and ``tfidf`` for each post and distinct token.

    ``term_id`` and ``tfidf`` are null for out-of-vocabulary tokens. A post without tokens
    produces one row with a null ``term``.
    """
    post_terms = posts.select(*POST_KEY, inline_outer(bag_of_words(col("tokens"))))
    idf_lookup = vocabulary.select(*TERM_KEY, "term_id", "idf")
    return join_lookup(post_terms, idf_lookup, TERM_KEY, "left").select(
        *POST_KEY, "term", "term_id", "tf", (col("tf") * col("idf")).alias("tfidf")
    )


def vectorize(
    posts: DataFrame, vocabulary: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one TF-IDF vector per post, with both raw ``counts`` and ``weights``.

    A post without vocabulary terms gets empty arrays. The columns in ``keep`` are passed through.
    A vocabulary small enough to broadcast is applied map-side to avoid a shuffle.
    """
    return Vectorizer(vocabulary).apply(posts, keep)


class Vectorizer:
    """Reusable ``vectorize`` that measures and distributes the vocabulary once for many batches.

    Tasks read the vocabulary from shared storage, so it is never collected to the driver. Like a
    staged table, it lives as long as the ``staging_scope`` in which the vectorizer was created.
    """

    def __init__(self, vocabulary: DataFrame) -> None:
        self._terms = vocabulary.select(*TERM_KEY, "term_id", "idf")
        self._count = None
        if fits_broadcast(self._terms):
            empty_terms = to_arrow_schema(self._terms.schema).empty_table()
            self._count = partial(
                count_terms, write_shared_table(self._terms), empty_terms
            )

    def apply(self, posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        columns = [*POST_KEY, *keep]
        if self._count is None:
            return posts.select(*columns).join(
                _vectorize_by_join(posts, self._terms), POST_KEY
            )
        vector_schema = StructType.fromDDL(
            f"vector_size int, term_ids array<{dict(self._terms.dtypes)['term_id']}>,"
            " counts array<int>, weights array<double>"
        )
        return posts.select(*columns, col("tokens").alias("_tokens")).mapInArrow(
            self._count, StructType([*posts.select(*columns).schema, *vector_schema])
        )


def _vectorize_by_join(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    entry = when(col("term_id").isNotNull(), struct("term_id", "tf", "tfidf"))
    post_entries = (
        compute_tfidf(posts, vocabulary)
        .groupBy(*POST_KEY)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    vocabulary_sizes = vocabulary.groupBy("corpus").agg(
        count("*").cast("int").alias("n_terms")
    )
    return join_lookup(post_entries, vocabulary_sizes, ["corpus"], "left").select(
        *POST_KEY,
        coalesce("n_terms", lit(0)).alias("vector_size"),
        col("entries.term_id").alias("term_ids"),
        col("entries.tf").alias("counts"),
        col("entries.tfidf").alias("weights"),
    )


def explode_vectors(vectors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode vectors into one row per post and term, with ``term_id``, ``tf`` and ``tfidf``."""
    entries = inline(arrays_zip("term_ids", "counts", "weights"))
    return vectors.select(*POST_KEY, *keep, entries.alias("term_id", "tf", "tfidf"))


def append_mixture(vectors: DataFrame) -> DataFrame:
    """Append the topic ``mixture`` to each vector, at the indices after the last term."""
    size = col("vector_size")
    topic_indices = transform("mixture", lambda _, topic: size + topic)
    return (
        vectors.withColumn("term_ids", concat("term_ids", topic_indices))
        .withColumn("weights", concat("weights", "mixture"))
        .withColumn("vector_size", size + array_size("mixture"))
    )


def attach_topics(posts: DataFrame, mixtures: DataFrame) -> DataFrame:
    """Full outer join on the post key. ``found_in`` is ``both``, ``posts`` or ``mixtures``."""
    joined = posts.withColumn("_post", lit(True)).join(
        mixtures.withColumn("_mixture", lit(True)), POST_KEY, "full"
    )
    found_in = (
        when(col("_post") & col("_mixture"), "both")
        .when(col("_post"), "posts")
        .otherwise("mixtures")
    )
    return joined.withColumn("found_in", found_in).drop("_post", "_mixture")


def lookup_terms(
    df: DataFrame, vocabulary: DataFrame, salt_by: str | None = None
) -> DataFrame:
    """Insert a ``term`` column after ``term_id``; it is null for ids not in the vocabulary.

    Pass ``salt_by`` if ``term_id`` may be skewed, as in a table with one row per post and term.
    """
    join_keys = ["corpus", "term_id"]
    terms = vocabulary.select(*join_keys, "term")
    if salt_by:
        joined = join_lookup(df, terms, join_keys, "left", salt_by)
    else:
        joined = join_shuffled(df, terms, join_keys, "left")
    insert_at = df.columns.index("term_id") + 1
    return joined.select(*df.columns[:insert_at], "term", *df.columns[insert_at:])


def with_term_counts(df: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add the ``term_count`` of each row's term, or 0 if it never occurs."""
    joined = df.join(frequencies, TERM_KEY, "left")
    return joined.select(
        *df.columns, coalesce("term_count", lit(0)).alias("term_count")
    )


def with_token_share(
    df: DataFrame, frequencies: DataFrame, output_col: str
) -> DataFrame:
    """Add ``term_count`` as a fraction of the corpus's total tokens, or null if it has none."""
    totals = frequencies.groupBy("corpus").agg(F.sum("term_count").alias("n_tokens"))
    return join_salted(df, totals, ["corpus"], "left", "term").select(
        *df.columns, try_divide("term_count", "n_tokens").alias(output_col)
    )


def value_join_fanout(vectors: DataFrame) -> DataFrame:
    """Find groups of posts with identical vectors and the fan-out of joining them by value.

    Joining posts to vectors on the token list, then to mixtures on the vector, turns n posts whose
    token lists occur m1, m2, ... times into n * (m1^2 + m2^2 + ...) rows. The count is computed
    without running the joins. ``vectors`` must include the posts' ``tokens`` column.
    """
    vector_key = ["corpus", "term_ids", "counts"]
    copies = col("copies").cast("decimal(19,0)")
    return (
        vectors.groupBy(*vector_key, "tokens")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .groupBy(*vector_key)
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("copies").alias("n_posts"),
            count("*").alias("n_token_lists"),
            (F.sum(copies) * F.sum(copies * copies))
            .cast("decimal(38,0)")
            .alias("joined_rows"),
        )
        .where(col("n_posts") > 1)
        .drop("term_ids", "counts")
    )
