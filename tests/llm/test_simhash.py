import random
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    reference_components,
    make_dirty_table,
)
from undertone.llm import queries
from undertone.llm.simhash import hamming_components, simhash_components
from undertone.llm.tasks import bk_trees
from undertone.operators import lookups
from undertone.sources.storage import stage


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_components(fingerprints, radius=3):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_components(fingerprints, edges)


def signed(value):
    return value - (value >> 63 << 64)


def test_handles_edge_case_and_long_texts_in_dirty_input(spark):
    long_text = prose("long", 8000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "a\vb c  d e",
        long_text,
        long_text + " more",
        prose(1),
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    components = brute_force_components(fingerprints)
    result = collect_by_id(
        simhash_components(make_dirty_table(documents(spark, texts)))
    )
    assert result == {
        n: (n, signed(fingerprints[n]), components[n]) for n in fingerprints
    }
    assert [result[n].component_id for n in (1, 2, 9, 13)] == [0, 0, 3, 12]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_components_match_brute_force_with_oversized_shards(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_SMALL_SIDE_BYTES", broadcast_bytes)
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    rows = list(enumerate(map(signed, fingerprints)))
    fingerprints_df = stage(
        spark.createDataFrame(rows, "doc_id long, fingerprint long")
    )
    result = collect_by_id(hamming_components(fingerprints_df, 3, tree_size=4))
    expected = brute_force_components(dict(enumerate(fingerprints)))
    assert {n: row.component_id for n, row in result.items()} == expected
    assert 20 < len(set(expected.values())) < 300


def test_bk_tree_children_are_keyed_by_distance_to_parent():
    trees = bk_trees.build(pa.array([[0b000, 0b001, 0b010, 0b011, 0b100], [5, 6]]))
    assert trees.to_pylist() == [[-1, 0, 1, 0, 2], [-1, 0]]


def test_simhash_dedup_job_on_full_corpus(spark, corpus_dir):
    input_pdf = pd.read_parquet(f"{corpus_dir}/documents.parquet")
    fingerprints = dict(zip(input_pdf.doc_id, map(fingerprint, input_pdf.text)))
    expected = {
        n: (n, f"{fingerprints[n]:016x}", root)
        for n, root in brute_force_components(fingerprints).items()
    }
    assert collect_by_id(queries.simhash_dedup(spark, corpus_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(documents(spark, [])).collect() == []
