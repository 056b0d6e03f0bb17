import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from loanloom.llm import pivots, queries
from loanloom.llm.corpus import read_corpus
from loanloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.samples import (
    CLUSTER_LIKE_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, settings, to_sorted_tuples


def fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(rows) -> list[tuple]:
    hashes = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    component_ids = reference_connected_components(hashes, edges)
    return sorted(
        (doc_id, f"{hashes[doc_id]:016x}", component_ids[doc_id]) for doc_id, _ in rows
    )


def make_clustered_fingerprints() -> list[int]:
    """Return signed fingerprints: a dense cluster, a chain and unrelated random values.

    Each step in the chain is at or just above the Hamming distance threshold.
    """
    rng = random.Random(5)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    chain = [rng.getrandbits(64)]
    for _ in range(300):
        chain.append(flip_bits(chain[-1], rng.choice([4, 4, 4, 5])))
    cluster = [flip_bits(2**64 - 1, rng.randint(1, 5)) for _ in range(300)]
    unrelated = [rng.getrandbits(64) for _ in range(300)]
    return np.array(list({*chain, *cluster, *unrelated, 0}), "u8").view("i8").tolist()


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_near_duplicate_groups_match_brute_force(spark, sample):
    rows = to_sorted_tuples(read_corpus(spark, sample).select("doc_id", "text"))
    result_df = queries.near_duplicate_groups(spark, sample)
    assert to_sorted_tuples(
        result_df.select("doc_id", "fingerprint", "component_id")
    ) == brute_force_clusters(rows)


def test_handles_edge_case_texts_and_large_duplicate_group(spark):
    base = make_text(2, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        base.upper(),
        *[base] * 60,
        *(f"{base} {n} more" for n in range(40)),
    ]
    rows = [*enumerate(texts), (4, "x")]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        result_df = find_near_duplicates(
            with_conflicting_columns(documents(spark, rows)), cell_size=16
        )
        assert to_sorted_tuples(
            result_df.select("doc_id", "fingerprint", "component_id")
        ) == brute_force_clusters(rows)


@pytest.mark.parametrize("reach", [0, 4, 7])
def test_pivot_pruning_keeps_all_close_pairs(reach):
    hashes = make_clustered_fingerprints()
    batches = pivots.find_close_pairs(
        np.zeros(len(hashes), int), np.array(hashes).view("u8"), reach
    )
    pairs = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    all_pairs = combinations(range(len(hashes)), 2)
    assert pairs == [
        (a, b) for a, b in all_pairs if distance(hashes[a], hashes[b]) <= reach
    ]


def test_splitting_oversized_cells_preserves_connected_components(spark):
    hashes = make_clustered_fingerprints()
    edges = to_sorted_tuples(
        pivots.build_spanning_edges(
            spark.createDataFrame(hashes, "long").toDF("bits"), 4, 40
        )
    )
    close_pairs = [pair for pair in combinations(hashes, 2) if distance(*pair) <= 4]
    assert reference_connected_components(
        hashes, edges
    ) == reference_connected_components(hashes, close_pairs)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    long_text = make_text(3, 3000)
    short_text = make_text(4, 100)
    expected_rows = [
        (1, long_text + " end"),
        (3, short_text),
        (7, None),
        (None, "alone"),
    ]
    rows = [
        *expected_rows,
        (2, long_text),
        (None, long_text),
        (3, short_text),
        (8, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(documents(spark, expected_rows))
    )


def test_deduplication_handles_empty_input(spark):
    assert to_sorted_tuples(drop_near_duplicates(documents(spark, []))) == []
