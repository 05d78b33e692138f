"""Near-duplicate detection using SimHash fingerprints and BK-tree search."""

from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    shiftright,
    size,
    when,
    xxhash64,
)

from undertone.llm.components import EDGE_SCHEMA, with_components
from undertone.llm.groups import (
    pair_blocks,
    split_into_blocks,
    join_summary,
    summarize_groups,
)
from undertone.llm.tables import deduplicate_by_id, working_space
from undertone.llm.tasks import bk_trees
from undertone.llm.text import NON_WHITESPACE_PATTERN, extract_lowercase_words
from undertone.sources.storage import stage

_BUCKET_KEY = ["table", "key"]
_TWO_LANE_MASK = 2**32 + 1


def simhash_components(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster documents by linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, the 64-bit ``fingerprint`` and ``component_id``, the smallest id in the
    connected component. The search has no false negatives. Null texts and texts without words get
    fingerprint 0 and are clustered as usual. Text is never truncated, and ids follow
    ``deduplicate_by_id``.
    """
    with working_space(documents.sparkSession) as stage_result:
        fingerprints = stage(compute_fingerprints(documents, shingle_size))
        return stage_result(hamming_components(fingerprints, max_distance))


def compute_fingerprints(documents: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Compute each document's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are n-grams of whitespace-separated words with A-Z lowercased, including duplicates.
    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    n_words = size("words")
    shingle = concat_ws(
        " ", *(get("words", col("start") + n) for n in range(shingle_size))
    )
    # Each sum counts two bit positions at once, one in each 32-bit half of a long.
    lane_sums = [
        F.sum(shiftright("hash", bit).bitwiseAND(_TWO_LANE_MASK)).alias(f"lane{bit}")
        for bit in range(32)
    ]
    return (
        deduplicate_by_id(documents.select("doc_id", "text"))
        .select(
            col("doc_id").cast("long"),
            extract_lowercase_words("text", NON_WHITESPACE_PATTERN).alias("words"),
        )
        .select("*", posexplode_outer("words").alias("start", "word"))
        .filter(
            (n_words == 0) | (col("start") <= greatest(n_words - shingle_size, lit(0)))
        )
        .select(
            "doc_id", when(n_words > 0, xxhash64(shingle)).otherwise(0).alias("hash")
        )
        .groupBy("doc_id")
        .agg(count("*").alias("n_shingles"), *lane_sums)
        .select(
            "doc_id",
            expr(" | ".join(map(_majority_bit_sql, range(64)))).alias("fingerprint"),
        )
    )


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    key_parts: int = 3,
    tree_size: int = 1024,
) -> DataFrame:
    """Add ``component_id`` to a staged table of ``doc_id`` and ``fingerprint``.

    Identical fingerprints collapse into one node. The bits are split into
    ``max_distance + key_parts`` parts, so near duplicates agree on at least ``key_parts`` of them.
    Each combination of that many parts forms a bucket key; the defaults give 20 keys of about 32
    bits, selective enough for billions of fingerprints. Each bucket is indexed in a BK-tree and
    queried with its own members. Buckets larger than ``tree_size`` are split into several trees,
    which are also queried with each other's members.
    """
    if max_distance < 0 or not 1 <= key_parts <= 64 - max_distance:
        raise ValueError(
            "Need max_distance >= 0, key_parts >= 1 and at most 64 parts in all."
        )
    nodes = stage(
        summarize_groups(
            fingerprints, ["fingerprint"], "doc_id", F.min("doc_id").alias("node")
        )
    )
    keys = [
        col("fingerprint").bitwiseAND(mask)
        for mask in _build_key_masks(max_distance, key_parts)
    ]
    entries = nodes.select(
        posexplode(array(keys)).alias(*_BUCKET_KEY), "node", "fingerprint"
    )
    build_tree_udf = arrow_udf(bk_trees.build, "array<int>")
    blocks = split_into_blocks(entries, _BUCKET_KEY, "node", tree_size)
    trees = stage(blocks.withColumn("parents", build_tree_udf("members.fingerprint")))
    edges = (
        pair_blocks(trees, _BUCKET_KEY)
        .select("members", "parents", "visitors")
        .mapInArrow(partial(bk_trees.link_visitors, max_distance), EDGE_SCHEMA)
    )
    clustered = join_summary(
        fingerprints, with_components(nodes, edges), ["fingerprint"], "doc_id"
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def _majority_bit_sql(bit: int) -> str:
    set_count_sql = f"shiftright(lane{bit % 32}, {bit // 32 * 32}) & {2**32 - 1}"
    return f"if(2 * ({set_count_sql}) > n_shingles, shiftleft(1L, {bit}), 0L)"


def _build_key_masks(max_distance: int, key_parts: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``key_parts`` parts."""
    n_parts = max_distance + key_parts
    masks = [
        sum(1 << bit for bit in range(64) if bit % n_parts in selected_parts)
        for selected_parts in combinations(range(n_parts), key_parts)
    ]
    return [mask - (mask >> 63 << 64) for mask in masks]
