"""Test SimHash grouping and BK-tree search against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cartloom.llm.bk_trees import BKForest, hamming_distance
from cartloom.llm.queries import simhash_groups
from cartloom.llm.simhash import (
    MAX_SHARD_SPLITS,
    _bucket_fingerprints,
    find_similar_pairs,
    drop_near_duplicates,
    generate_key_masks,
    find_near_duplicate_groups,
)
from cartloom.settings import BROADCAST_BYTES, configured
from cartloom.staging import stage
from tests.helpers import frame, collect_as_dict
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_input_columns,
    make_documents_df,
    lowercase_words,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = lowercase_words(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def brute_force_close_pairs(values, radius):
    distinct = sorted(set(values))
    unsigned = np.array([value % 2**64 for value in distinct], np.uint64)
    neighbours = (
        np.flatnonzero(np.bitwise_count(unsigned[:n] ^ bits) <= radius)
        for n, bits in enumerate(unsigned)
    )
    return [
        (distinct[n], value)
        for value, indices in zip(distinct, neighbours)
        for n in indices
    ]


def reference_components(values, edges):
    """Map each value to the set of values in its connected component."""
    components = {value: frozenset([value]) for value in values}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def make_clustered_values(seed, n_values):
    """Generate signed values that form chains and clusters: most differ from an earlier value by a few bits."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < n_values:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 30]))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 3, 40])
def test_forest_search_returns_exactly_same_key_values_within_radius(radius):
    values = make_clustered_values(0, 900)
    probes = make_clustered_values(0, 1200)
    forest = BKForest.build(values % 2, values)
    parents, distances = np.divmod(forest.edges, 65)
    assert (
        hamming_distance(forest.values[parents], forest.values[forest.children])
        == distances
    ).all()
    matches = [
        pair
        for block in forest.search(probes % 3, probes, radius)
        for pair in zip(*block)
    ]
    is_close = (hamming_distance(probes[:, None], forest.values) <= radius) & (
        probes[:, None] % 3 == forest.keys
    )
    assert sorted(matches) == list(zip(*np.nonzero(is_close)))


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10, 4), (10**8, 10), (10**11, 20)]
)
def test_similar_fingerprints_share_bucket_key_at_any_corpus_size(
    n_fingerprints, n_masks
):
    masks = generate_key_masks(n_fingerprints, 3)
    assert len(masks) == n_masks
    flip_masks = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(any(not flip_mask & mask for mask in masks) for flip_mask in flip_masks)


@pytest.mark.parametrize(
    ("radius", "shard_nodes", "broadcast"),
    [(3, 4096, 2**26), (3, 8, 0), (5, 64, 2**26)],
)
def test_components_match_brute_force_for_any_shard_size(
    spark, radius, shard_nodes, broadcast
):
    values = make_clustered_values(1, 700).tolist()
    with configured(spark, {BROADCAST_BYTES.key: broadcast}):
        fingerprints_df = stage(frame(spark, "fingerprint bigint", zip(values)))
        edges = find_similar_pairs(fingerprints_df, radius, shard_nodes).collect()
    assert reference_components(values, edges) == reference_components(
        values, brute_force_close_pairs(values, radius)
    )


def test_oversized_bucket_is_rebucketed_instead_of_exceeding_split_limit(spark):
    hot_mask, *other_masks = generate_key_masks(0, 3)
    hot_bucket = (
        np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 3000) & ~hot_mask
    )
    # These differ from their originals under every bucket key except the hot key.
    neighbours = hot_bucket[:300] ^ sum(mask & -mask for mask in other_masks)
    values = np.unique(np.concatenate([hot_bucket, neighbours])).tolist()
    fingerprints_df = stage(frame(spark, "fingerprint bigint", zip(values)))
    assert (
        _bucket_fingerprints(fingerprints_df, 3, 32)
        .filter(f"piece >= {MAX_SHARD_SPLITS}")
        .isEmpty()
    )
    edges = find_similar_pairs(fingerprints_df, 3, 32).collect()
    assert reference_components(values, edges) == reference_components(
        values, brute_force_close_pairs(values, 3)
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        n: reference_fingerprint(text)
        for n, text in read_sample_rows(sample_dir("0.1"), "documents", "doc_id, text")
    }
    components = reference_components(
        fingerprints.values(), brute_force_close_pairs(fingerprints.values(), 3)
    )
    assert max(map(len, components.values())) > 1
    min_doc_ids = {fp: n for n, fp in sorted(fingerprints.items(), reverse=True)}
    expected = {
        n: (f"{fp:016x}", min(map(min_doc_ids.get, components[fp])))
        for n, fp in fingerprints.items()
    }
    assert (
        collect_as_dict(
            simhash_groups(spark, sample_dir("0.1")),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    fingerprints = [
        (row[0], reference_fingerprint(row[1])) for row in EDGE_CASE_DOCUMENTS
    ]
    min_doc_ids = {
        fp: min(
            (n for n, other in fingerprints if other == fp and n is not None),
            default=None,
        )
        for _, fp in fingerprints
    }
    actual = [
        (n, fp % 2**64, component_id)
        for n, fp, component_id in find_near_duplicate_groups(docs).collect()
    ]
    assert Counter(actual) == Counter(
        (n, fp, min_doc_ids[fp]) for n, fp in fingerprints
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert Counter(
        (reference_fingerprint(row.text), row.doc_id)
        for row in deduplicated_df.collect()
    ) == Counter(min_doc_ids.items())
    assert_preserves_input_columns(deduplicated_df)
