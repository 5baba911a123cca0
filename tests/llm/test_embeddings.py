"""Test near-duplicate vector grouping against brute-force pairwise comparison."""

import numpy as np
import pytest

from joulebook.llm import embeddings, jobs
from joulebook.llm.embeddings import VectorSettings, find_near_duplicate_vectors
from joulebook.llm.quantisation import Quantiser, fit_itq_rotation
from tests.llm.samples import find_connected_components, make_df_with_extra_columns
from tests.support import assert_same_rows, make_df, collect_rows, read_table_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(base_vectors, cosine, rng):
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    directions = rng.standard_normal(base_vectors.shape)
    directions = l2_normalize(
        directions
        - (directions * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    return cosine * base_vectors + np.sqrt(1 - cosine**2) * directions


def brute_force_deduplicate(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        dict(vec_id=n, n_links=adjacency[n].sum(), component_id=root, kept=root == n)
        for n, root in roots.items()
    ]


def search(spark, vectors, settings=VectorSettings()):
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    return sorted(
        collect_rows(
            find_near_duplicate_vectors(make_df(spark, rows, VECTORS_SCHEMA), settings)
        ),
        key=lambda r: r["vec_id"],
    )


def test_job_matches_brute_force(spark, tiny_dir):
    rows = sorted(
        read_table_rows(tiny_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_deduplicate(np.array([row["embedding"] for row in rows]))
    assert_same_rows(jobs.group_similar_vectors(spark, tiny_dir), expected)


@pytest.mark.parametrize(("width", "shift"), [(64, 0.0), (200, 1.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, shift):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((1_200, width)) + shift)
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:600], 0.9501, rng),
            make_vectors_at_cosine(base_vectors[600:], 0.9499, rng),
        ]
    )
    actual = np.array(
        [
            row["n_links"]
            for row in search(spark, vectors, VectorSettings(sample_rows=500))
        ]
    )
    expected = np.array([row["n_links"] for row in brute_force_deduplicate(vectors)])
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() > 0


def test_large_duplicate_and_near_duplicate_clusters_are_counted_exactly_across_tiles(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((200, 32)))
    chain = [base_vectors[2:3]]
    for _ in range(5):
        chain.append(make_vectors_at_cosine(chain[-1], 0.99, rng))
    # A dense cluster, vectors that match only part of it, a second cluster at its boundary, and a loose cluster.
    boundary_vector = make_vectors_at_cosine(base_vectors[:1], 0.952, rng)[0]
    cluster_specs = [
        (base_vectors[0], 250, 0.999),
        (base_vectors[0], 120, 0.951),
        (boundary_vector, 250, 0.999),
        (base_vectors[3], 250, 0.98),
    ]
    near_duplicates = np.vstack(
        [
            make_vectors_at_cosine(np.tile(center, (size, 1)), cosine, rng)
            for center, size, cosine in cluster_specs
        ]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                np.tile(near_duplicates[:2], (100, 1)),
                3 * base_vectors[1:2],
                *chain[1:],
            ]
        )
    )
    captured_inputs = []
    original_table_entries = embeddings._table_entries
    monkeypatch.setattr(
        embeddings,
        "_table_entries",
        lambda *args: captured_inputs.append(args[0]) or original_table_entries(*args),
    )
    assert_same_rows(
        search(spark, vectors, VectorSettings(recall=1.0, tile_rows=100)),
        brute_force_deduplicate(vectors),
    )
    assert captured_inputs[0].count() < len(vectors) - 600


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    vectors = [
        [1.0, 2.0],
        [1e200, 2e200],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
        [5.0],
        *invalid_vectors,
        *invalid_vectors,
    ]
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    df = make_df_with_extra_columns(
        spark,
        [*rows, *rows, {"embedding": [1.0, 2.0]}],
        ["node", "digest", "kept"],
        VECTORS_SCHEMA,
    )
    expected = [
        dict(vec_id=n, n_links=0, component_id=n, kept=True)
        for n in (None, *range(2, len(rows)))
    ]
    expected += [dict(vec_id=n, n_links=1, component_id=0, kept=n == 0) for n in (0, 1)]
    assert_same_rows(find_near_duplicate_vectors(df), expected)


def test_handles_empty_input(spark):
    assert search(spark, np.empty((0, 2))) == []


def test_itq_rotation_reduces_quantisation_error_and_bits_are_balanced():
    vectors = l2_normalize(
        np.random.default_rng(2).standard_normal((1_000, 16)) * np.geomspace(1, 0.1, 16)
        + 0.1
    )
    initial, learned = (
        vectors @ fit_itq_rotation(vectors, np.random.default_rng(3), n_iterations)
        for n_iterations in (0, 20)
    )
    assert np.linalg.norm(learned, axis=1) == pytest.approx(1)
    assert np.linalg.norm(np.sign(learned) - learned) < np.linalg.norm(
        np.sign(initial) - initial
    )
    codes = Quantiser.fit(vectors, np.random.default_rng(4)).encode(vectors)
    assert np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) == pytest.approx(
        0.5, abs=0.1
    )
