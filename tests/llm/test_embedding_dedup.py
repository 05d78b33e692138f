import numpy as np
import pytest

from tests.llm.support import collect_by_id, reference_components, make_dirty_table
from undertone.llm import queries
from undertone.llm.embedding_dedup import embedding_components
from undertone.llm.tasks.binary_codes import learn_rotation
from undertone.sources.storage import stage


def table(spark, vectors, labels):
    rows = [(n, *row) for n, row in enumerate(zip(vectors, labels))]
    return stage(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors, labels):
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    return adjacency & ~np.eye(len(labels), dtype=bool)


@pytest.mark.parametrize(("width", "offset"), [(64, 0.0), (200, 1.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, offset):
    rng = np.random.default_rng(1)
    bases = l2_normalize(rng.normal(offset, size=(1000, width)))
    neighbors = [
        rotate_to_cosine(bases[:500], 0.9301, rng),
        rotate_to_cosine(bases[500:], 0.9299, rng),
    ]
    vectors = np.vstack([bases, *neighbors])
    result = collect_by_id(
        embedding_components(table(spark, vectors.tolist(), [0] * 2000))
    )
    actual = np.array([result[n].n_links for n in range(2000)])
    expected = brute_force_adjacency(vectors, np.zeros(2000)).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum() >= 950


@pytest.mark.parametrize("block_size", [16, 512])
def test_dense_cluster_of_exact_and_near_duplicates_matches_brute_force(
    spark, block_size
):
    rng = np.random.default_rng(2)
    bases = l2_normalize(rng.normal(size=(400, 64)))
    cluster = rotate_to_cosine(np.repeat(bases[:1], 150, axis=0), 0.998, rng)
    vectors = rng.permutation(
        np.vstack([bases, cluster, cluster[:30], cluster[:5], 3 * bases[:9]])
    )
    labels = rng.integers(2, size=len(vectors))
    adjacency = brute_force_adjacency(vectors, labels)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = table(spark, vectors.tolist(), labels.tolist())
    result = collect_by_id(embedding_components(embeddings_df, block_size=block_size))
    assert result == {
        n: (n, adjacency[n].sum(), root, n == root) for n, root in components.items()
    }


def test_invalid_or_mismatched_vectors_are_singletons_in_dirty_input(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    valid = [[1.0, 2.0], [1e300, 2e300], [1e-300, 2e-300]]
    vectors = [
        *valid,
        *invalid,
        *invalid,
        [1.0, 2.0, 0.0],
        [1.0, 2.0],
        [1.0, 2.0],
        [1.0, 2.0],
    ]
    labels = [0] * (len(vectors) - 3) + [1, None, None]
    result = collect_by_id(
        embedding_components(make_dirty_table(table(spark, vectors, labels)))
    )
    singletons = {n: (n, 0, n, True) for n in range(3, len(vectors))}
    assert result == {
        0: (0, 2, 0, True),
        1: (1, 2, 0, False),
        2: (2, 2, 0, False),
        **singletons,
    }


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2000, 16)) * np.linspace(0.1, 3, 16)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert (
        np.abs(points @ rotation).sum()
        > np.abs(points @ random_rotation).sum()
        > np.abs(points).sum()
    )
    assert np.allclose((points @ rotation > 0).mean(axis=0), 0.5, atol=0.05)


def test_embedding_dedup_job_on_full_table(spark, corpus_dir):
    input_pdf = spark.read.parquet(f"{corpus_dir}/embeddings.parquet").toPandas()
    adjacency = brute_force_adjacency(
        np.stack(input_pdf.embedding).astype(float), input_pdf.label.to_numpy()
    )
    result = collect_by_id(queries.embedding_dedup(spark, corpus_dir))
    assert [result[n].n_links for n in input_pdf.vec_id] == adjacency.sum(
        axis=1
    ).tolist()


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, [], [])).collect() == []
