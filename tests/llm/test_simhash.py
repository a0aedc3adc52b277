"""Tests for SimHash fingerprints and connected components against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from shelfwise.llm import simhash
from shelfwise.llm.queries import near_duplicate_groups
from tests.comparing import assert_rows_equal, create_df, to_sorted_rows, settings
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def to_signed_int64(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset({node}) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(
    fingerprints: set[int], max_distance: int = 3
) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct, find_near_duplicate_pairs(distinct)
    )
    pairs_with_id = [pair for pair in fingerprints if pair[0] is not None]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in pairs_with_id if other in components[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def make_near_duplicates(n: int) -> list[tuple]:
    return [
        (2000 - i, f"{generate_text(5, 600)} {generate_text(10 + i, 2 + i % 9)}")
        for i in range(n)
    ]


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    rows = make_edge_case_rows() + make_near_duplicates(30)
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in brute_force(rows)
    ]
    assert len({row[1] for row in expected[-30:]}) > 2 * len(
        {row[2] for row in expected[-30:]}
    )
    assert_rows_equal(simhash.find_near_duplicates(documents(spark, rows)), expected)


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute_force(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]
    assert_rows_equal(near_duplicate_groups(spark, sample_dir), expected_hex)


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_tiling_preserves_connected_components(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "LIST_BLOCK", 8)
    rng = random.Random(distance)
    random_walk = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        random_walk.append(
            rng.choice(random_walk) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(random_walk)
    fingerprints_df = create_df(
        spark, [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = to_sorted_rows(simhash.link_fingerprints(fingerprints_df, distance))
    actual = find_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_position_set_is_disjoint_from_changed_bytes(distance):
    position_sets = simhash.get_byte_position_sets(distance)
    assert distance != 3 or len(position_sets) == 14
    for changed_bytes in combinations(range(8), distance):
        assert any(
            set(changed_bytes).isdisjoint(positions) for positions in position_sets
        )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(
        spark,
        [*make_edge_case_rows(), (None, "one"), (5, generate_text(907, 80).upper())],
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id"),
        [(i,) for i in (5, 900, 903, 904, None, 906, 908, 909, 910)],
    )


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
