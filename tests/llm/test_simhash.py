"""Tests for SimHash grouping and connected components against brute-force and set-merging references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from joulebook.llm import components, jobs, simhash
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    find_connected_components,
    make_df_with_extra_columns,
    split_words,
)
from tests.support import make_df, collect_rows


def reference_fingerprint(text):
    words = [
        "".join(char.lower() if char.isascii() else char for char in word)
        for word in split_words(text)
    ]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_radius(hashes, radius):
    return [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= radius
    ]


def make_similar_fingerprints(n_fingerprints):
    """Generate distinct fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n_fingerprints:
        candidate = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
        )
        fingerprints += [candidate] * (candidate not in fingerprints)
    return np.array(fingerprints, np.uint64)


def test_job_matches_brute_force_reference(spark, corpus, corpus_dir):
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in corpus}
    expected = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    rows = collect_rows(jobs.group_similar_texts(spark, corpus_dir))
    assert sorted(
        (row["doc_id"], row["fingerprint"], row["component_id"]) for row in rows
    ) == sorted(
        (doc_id, f"{value:016x}", expected[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert len(set(expected.values())) < len(expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_hamming_search_matches_brute_force_per_bucket(radius):
    fingerprints = make_similar_fingerprints(300)
    ends = np.repeat([1, 64, 66, 300], [1, 63, 2, 234])
    expected = [
        (a, b)
        for a, b in find_pairs_within_radius(
            dict(enumerate(fingerprints.tolist())), radius
        )
        if b < ends[a]
    ]
    assert (
        sorted(zip(*simhash.find_hamming_pairs(fingerprints, ends, radius))) == expected
    )


def test_splitting_oversized_buckets_preserves_components(spark, tiny_batches):
    fingerprints = make_similar_fingerprints(250).view(np.int64).tolist()
    nodes = make_df(spark, [{"node": value} for value in fingerprints], "node long")
    edges = collect_rows(
        simhash.link_similar_fingerprints(
            nodes, simhash.SimHashSettings(bucket_limit=6)
        )
    )
    expected = find_connected_components(
        fingerprints, find_pairs_within_radius(dict(zip(fingerprints, fingerprints)), 2)
    )
    assert (
        find_connected_components(
            fingerprints, [(edge["a"], edge["b"]) for edge in edges]
        )
        == expected
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    edges = (
        [(node, node + 1) for node in range(100)]
        + [(250, node) for node in range(150, 250)]
        + [(260, 260)]
    )
    random.Random(2).shuffle(edges)
    nodes = make_df(
        spark,
        [{"node": node, "first_id": node} for node in range(270)],
        "node long, first_id long",
    )
    result = components.with_connected_components(
        nodes, make_df(spark, [{"a": a, "b": b} for a, b in edges], "a long, b long")
    )
    assert {
        row["node"]: row["component_id"] for row in collect_rows(result)
    } == find_connected_components(range(270), edges)


def test_deduplication_keeps_one_document_per_group_and_all_columns(spark):
    long_text = generate_text(1, 70_000)
    rows = documents(
        [
            long_text,
            long_text.upper(),
            long_text + " more",
            generate_text(2),
            None,
            "",
            *[generate_text(3)] * 40,
        ]
    )
    rows += [rows[3], {"doc_id": None, "text": generate_text(2)}]
    docs = make_df_with_extra_columns(
        spark, rows, ["fingerprint", "component_id", "place", "row", "_lookup_0", "a.b"]
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(str(row["doc_id"]) for row in collect_rows(deduplicated)) == [
        "0",
        "3",
        "4",
        "6",
        "None",
    ]


def test_empty_input(spark):
    assert (
        collect_rows(simhash.drop_near_duplicates(make_df(spark, [], DOCUMENTS_SCHEMA)))
        == []
    )
