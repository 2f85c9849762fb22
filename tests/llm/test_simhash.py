"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs comparison in Python."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from ordermart.llm.queries import simhash_groups
from ordermart.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from ordermart.llm.tables import read_corpus_table
from ordermart.workspace import create_local_dataframe
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.test_graphs import merge_overlapping


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hash_bits = [
        f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)]
            for column in zip(*hash_bits, strict=True)
        ),
        2,
    )


def group_by_hamming_distance(fingerprints, radius=4):
    return merge_overlapping(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    )


def compute_reference_groups(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    groups_by_fingerprint = {
        member: group
        for group in group_by_hamming_distance(
            {fingerprint for _, fingerprint in doc_fingerprints}
        )
        for member in group
    }

    def get_min_doc_id(fingerprint):
        group = groups_by_fingerprint.get(fingerprint, {fingerprint})
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in group and doc_id is not None
            ),
            default=None,
        )

    return sort_rows(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(8)
    texts = [generate_text(rng, 600) for _ in range(5)]
    for _ in range(60):
        words = rng.choice(texts).split()
        words[rng.randrange(600)] = "changed"
        texts.append(" ".join(words))
    return [
        *enumerate([*texts, "A  b\nC", "a b c", "É", "é"]),
        (None, texts[0]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("radius", "tile_size", "shard_size"),
    [(4, 1000, 10_000), (4, 40, 10_000), (3, 30, 100)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, radius, tile_size, shard_size
):
    rng = Random(9)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        )
    fingerprints = {
        *fingerprints,
        *(fingerprints[2] ^ 1 << a ^ 1 << b for a, b in combinations(range(20), 2)),
    }
    fingerprints_df = create_local_dataframe(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint bigint",
    )
    edges = link_fingerprints(fingerprints_df, radius, tile_size, shard_size).collect()
    assert merge_overlapping(
        (a % 2**64, b % 2**64) for a, b in edges
    ) == group_by_hamming_distance(fingerprints, radius)
    assert len(edges) < 190 * 189 / 2


def test_groups_match_brute_force(spark, rows):
    actual = collect_sorted_rows(near_duplicate_groups(documents(spark, rows)))
    assert sort_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id, _ in actual
    ) == compute_reference_groups(rows)
    assert (
        len({fingerprint for _, fingerprint, group_id, _ in actual if group_id == 0})
        > 1
    )
    assert {size for *_, group_id, size in actual if group_id == 1001} == {3}


def test_deduplication_keeps_exactly_one_row_per_group(spark, rows):
    deduped_rows = collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, group_id in compute_reference_groups(rows)
        if doc_id == group_id
    }
    assert Counter(
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in deduped_rows
    ) == Counter(representatives)


def test_sample_groups_match_reference(spark, sample_dir):
    sample_rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in compute_reference_groups(sample_rows)
    ]
    assert (
        collect_sorted_rows(
            simhash_groups(spark, sample_dir), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
