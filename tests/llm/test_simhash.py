"""SimHash fingerprints and near-duplicate groups match a brute-force all-pairs reference."""

import random
from itertools import combinations_with_replacement

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    split_on_whitespace,
    documents,
    lower_ascii,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, frame, collect_sorted
from tidecast.llm import jobs
from tidecast.llm.components import connected_components
from tidecast.llm.pigeonring import Ring, link_fingerprints
from tidecast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return int(np.uint64(value).view(np.int64))


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_clusters(hashes, max_distance=3):
    pairs = [
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]
    return reference_components(hashes, pairs)


def make_near_duplicates():
    edited = [
        (n, generate_text(n % 4, 900) + " " + generate_text(n, n % 9))
        for n in range(60)
    ]
    return (
        EDGE_CASE_DOCUMENTS
        + edited
        + [
            (n, generate_text(7, 50).upper() if n % 2 else generate_text(7, 50))
            for n in range(100, 140)
        ]
    )


def test_groups_match_brute_force(spark, configure):
    configure(broadcastBytes=0, hotKeyRows=5)
    rows = make_near_duplicates()
    group_ids = brute_force_clusters(
        {doc_id: fingerprint(text) for doc_id, text in rows if doc_id is not None}
    )
    expected = [
        (doc_id, to_signed_int64(fingerprint(text)), group_ids.get(doc_id))
        for doc_id, text in rows
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows)).collect(), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_near_duplicates()
    docs = documents(spark, rows)
    group_ids = brute_force_clusters(
        {doc_id: fingerprint(text) for doc_id, text in rows if doc_id is not None}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        collect_sorted(deduped_df, "doc_id", "text"),
        {row for row in rows if group_ids.get(row[0]) == row[0]},
    )


def test_job_groups_stored_documents(spark, tiny_dir):
    hashes = {
        doc_id: fingerprint(text)
        for doc_id, text in read_table_rows(tiny_dir, "documents", "doc_id, text")
    }
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", group)
        for doc_id, group in brute_force_clusters(hashes).items()
    ]
    assert_same_rows(jobs.group_near_duplicates(spark, tiny_dir).collect(), expected)


@pytest.mark.parametrize("distance", range(6))
def test_pigeonring_filter_has_no_false_negatives(distance):
    ring = Ring(distance)
    masks, chains = ring.key_masks(), ring.chains()
    for segments in combinations_with_replacement(range(ring.n_segments), distance):
        diff_bits = 0
        for segment in segments:
            unused_bits = ring.bits(segment, {0}) & ~diff_bits
            diff_bits |= unused_bits & -unused_bits
        assert any(
            not diff_bits & mask
            and all(
                (diff_bits & int(chain_masks[start])).bit_count() <= limit
                for chain_masks, limit in chains
            )
            for start, mask in masks
        )


def test_splitting_oversized_buckets_preserves_components(spark, configure):
    configure(bucketFingerprints=60)
    rng = random.Random(1)
    base_hash = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 30)
    variants = {
        base_hash ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(3, 6)))
        for _ in range(900)
    }
    hashes = dict(enumerate(variants))
    nodes = frame(
        spark,
        [(node, to_signed_int64(value)) for node, value in hashes.items()],
        "node long, fingerprint long",
    )
    expected = brute_force_clusters(hashes)
    assert 1 < len(set(expected.values())) < len(hashes) / 2
    assert (
        reference_components(hashes, collect_sorted(link_fingerprints(nodes, 3)))
        == expected
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(-60, 60), 120)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        (1000, 1001),
        (1001, 1000),
        (7, 7),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = collect_sorted(connected_components(frame(spark, edges, "a long, b long")))
    assert actual == sorted(
        (node, label) for node, label in expected.items() if node != label
    )
