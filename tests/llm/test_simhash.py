"""Check SimHash fingerprints, near-duplicate pairs and connected components against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    assert_preserves_clashing_columns,
    edge_case_documents,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows
from vitrine.llm.components import component_roots
from vitrine.llm.queries import simhash_groups
from vitrine.llm.simhash import find_near_duplicate_pairs, drop_near_duplicates
from vitrine.llm.workspace import store


def simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_groups(documents):
    """Return each document's ID and fingerprint, plus the minimum ID and row index in its near-duplicate group."""
    fingerprints = [simhash(text) for _, text, *_ in documents]
    indices = range(len(documents))
    components = connected_components(
        indices,
        [
            (a, b)
            for a, b in combinations(indices, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    min_ids = [
        min({documents[j][0] for j in components[i]} - {None}, default=None)
        for i in indices
    ]
    return [
        (documents[i][0], f"{fingerprints[i]:016x}", min_ids[i], min(components[i]))
        for i in indices
    ]


def test_simhash_groups_match_brute_force(spark, corpus):
    expected = brute_force_groups(
        read_stored_rows(corpus, "documents", "doc_id", "text")
    )
    assert_same_rows(
        collect_rows(simhash_groups(spark, corpus)), [row[:3] for row in expected]
    )


@pytest.mark.parametrize("radius", [2, 5])
def test_finds_each_near_duplicate_pair_once_across_cells_and_tiles(spark, radius):
    rng = random.Random(radius)
    centres = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(3))]
    bit_masks = [-(2**63), *(2**bit for bit in range(0, 63, 4))]
    values = sorted(
        {
            centre ^ sum(rng.sample(bit_masks, rng.randint(0, 4)))
            for centre in centres * 120
        }
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    actual = collect_rows(
        find_near_duplicate_pairs(
            store(fingerprints_df), radius, store, cell_size=100, tile_size=7
        )
    )
    expected = [
        (left, right)
        for left, right in combinations(values, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_component_roots_on_shuffled_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-50, 50), 100)
    edges = [*zip(path, path[1:]), *((700, leaf) for leaf in range(300, 700))]
    edges += [tuple(rng.sample(range(100, 200), 2)) for _ in range(60)] * 2
    components = connected_components({node for edge in edges for node in edge}, edges)
    roots_df = component_roots(
        spark.createDataFrame(edges, "one long, other long"), store
    )
    assert collect_rows(roots_df) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    documents_df = with_clashing_columns(
        table(spark, "documents", edge_case_documents()), "fingerprint", "ranking"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns and set(
        collect_rows(deduplicated_df)
    ) <= set(collect_rows(documents_df))
    min_id_by_group = {
        group: (min_id,)
        for _, _, min_id, group in brute_force_groups(edge_case_documents())
    }
    assert collect_rows(deduplicated_df, "doc_id") == sorted(min_id_by_group.values())
    assert_preserves_clashing_columns(deduplicated_df)
