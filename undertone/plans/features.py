"""Jobs that count terms and turn prepared posts into features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, count, desc, inline, lit, when

from undertone.columns import POST_KEY
from undertone.functions.arrays import is_complete
from undertone.operators import features, sentiment, splitting
from undertone.operators.ranking import top_n
from undertone.plans.inputs import Corpora, Inputs
from undertone.settings import CLASSIFIER_TOPICS, TOP_TERMS
from undertone.sources.results import resolve_result_folder
from undertone.sources.storage import stage


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term occurrences in each corpus's prepared posts."""
    return features.term_frequencies(Inputs(spark, data_dir).prepared())


def top_corpus_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus's 30 most frequent terms, with their share of its tokens."""
    counts = stage(term_frequencies(spark, data_dir))
    top_terms = top_n(counts, ["corpus"], [desc("term_count"), "term"], TOP_TERMS)
    ranked = top_terms.select("corpus", "rank", "term", "term_count")
    return features.with_token_share(ranked, counts, "share")


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based ids to each corpus's most frequent terms, by descending count."""
    vocabulary = features.build_vocabulary(term_frequencies(spark, data_dir))
    return vocabulary.select("corpus", "term_id", "term", "term_count")


def inverse_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF weight of each vocabulary term."""
    return Corpora.fit(Inputs(spark, data_dir).prepared()).vocabulary.drop("term_count")


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each prepared post as a sparse vector of term counts."""
    return Corpora.fit(Inputs(spark, data_dir).prepared()).vectors().drop("weights")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and TF-IDF weight of each vocabulary term in each prepared post."""
    return features.explode_vectors(
        Corpora.fit(Inputs(spark, data_dir).prepared()).vectors()
    )


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per prepared post, with its label and sparse TF-IDF vector."""
    return (
        Corpora.fit(Inputs(spark, data_dir).labelled())
        .vectors("sentiment")
        .drop("counts")
    )


def align_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved terms in the current posts. Shares sum to the vocabulary coverage per corpus."""
    saved_terms = (
        Inputs(spark, data_dir).table("saved_terms").select("corpus", "term_id", "term")
    )
    counts = stage(term_frequencies(spark, data_dir))
    aligned = features.with_term_counts(saved_terms, counts)
    return features.with_token_share(aligned, counts, "token_share")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each prepared post a label index, ordered by descending class size per corpus."""
    posts = stage(Inputs(spark, data_dir).labelled().select(*POST_KEY, "sentiment"))
    return sentiment.index_labels(posts).select(
        *posts.columns, "sentiment_index", "class_size"
    )


def split_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split prepared posts 80:20 into train and validation, and assign folds to training posts."""
    return splitting.split_posts(Inputs(spark, data_dir).prepared().select(*POST_KEY))


def value_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts with identical vectors and compute the fan-out of joining by value, not by id."""
    corpora = Corpora.fit(Inputs(spark, data_dir).prepared())
    return features.value_join_fanout(corpora.vectors("tokens"))


def attach_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of prepared posts and logged 15-topic mixtures."""
    inputs = Inputs(spark, data_dir)
    joined = features.attach_topics(inputs.labelled(), _logged_mixtures(inputs))
    return joined.select(*POST_KEY, "found_in", "sentiment", "doc_length", "mixture")


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each post's logged mixture to its TF-IDF vector and return the non-zero entries.

    Posts whose mixture is missing or incomplete are written to the ``set_aside`` table and counted
    in ``set_aside_counts``.
    """
    inputs = Inputs(spark, data_dir)
    corpora = Corpora.fit(inputs.prepared())
    mixtures = _logged_mixtures(inputs).withColumn("logged", lit(True))
    reason = when(col("logged").isNull(), "missing").when(
        ~is_complete(col("mixture"), CLASSIFIER_TOPICS), "unusable"
    )
    vectors = corpora.vectors().drop("counts")
    joined = stage(
        vectors.join(mixtures, POST_KEY, "left").withColumn("reason", reason)
    )

    rejected = joined.dropna(subset="reason").select(*POST_KEY, "reason")
    rejected_counts = rejected.groupBy("corpus", "reason").agg(
        count("*").alias("n_posts")
    )
    results = resolve_result_folder(
        spark, output_dir, "assemble_features", whole_tables=True
    )
    results.write_all({"set_aside": rejected, "set_aside_counts": rejected_counts})

    assembled = features.append_mixture(joined.filter(col("reason").isNull()))
    entries = inline(arrays_zip("term_ids", "weights")).alias("slot", "weight")
    return assembled.select(*POST_KEY, entries, "vector_size").filter(
        col("weight") != 0
    )


def _logged_mixtures(inputs: Inputs) -> DataFrame:
    mixtures = inputs.table("logged_mixtures").filter(col("k") == CLASSIFIER_TOPICS)
    return mixtures.select(*POST_KEY, "mixture").dropDuplicates(POST_KEY)
