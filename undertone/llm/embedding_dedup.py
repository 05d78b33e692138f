"""Near-duplicate detection for embeddings using learned binary codes and multi-index hashing."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    forall,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from undertone.llm.components import with_components
from undertone.llm.groups import (
    pair_blocks,
    split_into_blocks,
    join_summary,
    summarize_groups,
)
from undertone.llm.tables import deduplicate_by_id, working_space
from undertone.llm.tasks import binary_codes
from undertone.llm.tasks.arrays import list_lengths
from undertone.llm.tasks.binary_codes import Quantizer
from undertone.sources.storage import stage

_BUCKET_KEY = ["label", "width", "table", "key"]
_DEDUP_KEY = ["label", "embedding"]
# The substring bit width targets this many vectors per bucket, clamped to the bounds below.
_VECTORS_PER_BUCKET = 8
_MIN_BITS, _MAX_BITS = 10, 30


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.98,
    sample_size: int = 4096,
    block_size: int = 512,
    seed: int = 1,
) -> DataFrame:
    """Cluster vectors within each ``label`` by linking pairs with cosine >= ``min_cosine``.

    Iterative quantization learns binary codes from at most ``sample_size`` vectors. Each vector is
    indexed in one hash table per substring of its code, using enough tables to find a pair at the
    threshold with probability ``recall``; more similar pairs have higher recall. Buckets are
    compared by Hamming distance in blocks of about ``block_size``. Only vectors with a candidate
    match are fetched and verified by double-precision cosine similarity. Blocks emit edge counts
    and roots, never individual pairs.

    Expects ``vec_id``, ``embedding`` and ``label``. Returns ``vec_id``, ``n_links`` (its degree),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether it has that id).
    Identical valid vectors with the same label are always linked. Rows with a null label, or whose
    vector is null, empty, zero or has null or non-finite elements, are singletons. Vectors of
    different dimensions are never linked. Ids are handled by ``deduplicate_by_id``.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    projected = embeddings.select(col("vec_id").cast("long"), "embedding", "label")
    deduplicated = deduplicate_by_id(projected, "vec_id", "embedding")
    valid = deduplicated.filter(_is_valid_embedding())
    singletons = deduplicated.filter(~_is_valid_embedding()).select(
        "vec_id", lit(0), "vec_id"
    )
    with working_space(embeddings.sparkSession) as persist_result:
        nodes = stage(
            summarize_groups(valid, _DEDUP_KEY, "vec_id", F.min("vec_id").alias("node"))
        )
        quantizer = _fit_quantizer_on_sample(
            nodes, min_cosine, recall, sample_size, seed
        )
        edges = stage(_find_similarity_edges(nodes, quantizer, min_cosine, block_size))
        counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        clusters = with_components(nodes, edges.select("node", "root")).join(
            counts, "node", "left"
        )
        n_links = coalesce("n_links", lit(0)) + col("n_rows") - 1
        joined = join_summary(valid, clusters, _DEDUP_KEY, "vec_id")
        result = joined.select(
            "vec_id", n_links.alias("n_links"), "component_id"
        ).union(singletons)
        return persist_result(
            result.withColumn("kept", col("vec_id") == col("component_id"))
        )


def _is_valid_embedding() -> Column:
    finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    nonzero = exists("embedding", lambda value: value != 0)
    return coalesce(col("label").isNotNull() & finite & nonzero, lit(False))


def _fit_quantizer_on_sample(
    nodes: DataFrame, min_cosine: float, recall: float, sample_size: int, seed: int
) -> Quantizer:
    sampled = (
        nodes.orderBy(xxhash64("node", lit(seed)))
        .limit(sample_size)
        .select("embedding")
    )
    vectors = sampled.toArrow()["embedding"].combine_chunks() or pa.array([[1.0]])
    unit_vectors = binary_codes.to_unit_vectors(
        vectors, int(np.median(list_lengths(vectors)))
    )
    max_group_size = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits = min(
        max((max_group_size // _VECTORS_PER_BUCKET).bit_length(), _MIN_BITS), _MAX_BITS
    )
    return binary_codes.fit_quantizer(unit_vectors, min_cosine, bits, recall, seed)


def _find_similarity_edges(
    nodes: DataFrame, quantizer: Quantizer, min_cosine: float, block_size: int
) -> DataFrame:
    """Return ``(node, root, n_links)`` for each block pair in which a node has matches."""

    def encode(vectors: pa.Array) -> pa.Array:
        return quantizer.encode(vectors)

    code = arrow_udf(encode, "array<int>")("embedding").alias("code")
    codes = stage(nodes.select("label", size("embedding").alias("width"), "node", code))
    bucket_entries = codes.select("*", posexplode("code").alias("table", "key"))
    candidates = (
        pair_blocks(
            stage(split_into_blocks(bucket_entries, _BUCKET_KEY, "node", block_size)),
            _BUCKET_KEY,
        )
        .withColumn("own", expr("members[0].node = visitors[0].node"))
        .select("table", "own", "members", "visitors")
        .mapInArrow(
            partial(binary_codes.shortlist, quantizer.radius),
            "table int, own boolean, members array<long>, visitors array<long>",
        )
    )
    entry = struct("node", "code", "n_rows", "embedding")
    return (
        candidates.filter("size(members) > 0")
        .selectExpr(
            "table",
            "own",
            "array(members[0], visitors[0]) AS meeting",
            "size(members) AS n_members",
            "posexplode(concat(members, visitors)) AS (place, node)",
        )
        .join(codes.select("node", "code"), "node")
        .join(nodes.select("node", "n_rows", "embedding"), "node")
        .groupBy("table", "own", "meeting")
        .agg(
            collect_list(when(col("place") < col("n_members"), entry)).alias("members"),
            collect_list(when(col("place") >= col("n_members"), entry)).alias(
                "visitors"
            ),
        )
        .mapInArrow(
            partial(binary_codes.rerank, quantizer.radius, min_cosine),
            "node long, root long, n_links long",
        )
    )
