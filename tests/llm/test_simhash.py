"""Test SimHash fingerprints, similar-pair search and connected components against brute force."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from salesprep.llm import cluster_near_duplicates, drop_near_duplicates, jobs
from salesprep.llm.components import connected_components
from salesprep.llm.simhash import find_similar_pairs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_parquet_rows,
)


def compute_reference_simhash(text: str | None, shingle_words: int = 3) -> int:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_words]).encode(), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, compute_reference_simhash(text)) for doc_id, text in rows]
    groups = {bits: {bits} for _, bits in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))

    def get_component_id(bits: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, fp in fingerprints
                if fp in groups[bits] and doc_id is not None
            ),
            default=None,
        )

    return sort_rows(
        (doc_id, f"{bits:016x}", get_component_id(bits))
        for doc_id, bits in fingerprints
    )


def test_sample_documents_match_brute_force(spark, small_source):
    expected = brute_force_near_duplicates(
        [(row["doc_id"], row["text"]) for row in read_parquet_rows(small_source)]
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert (
        collect_sorted_rows(jobs.near_duplicate_groups(spark, small_source)) == expected
    )


def test_edge_case_rows_match_brute_force(spark, odd_corpus):
    assert collect_sorted_rows(
        jobs.near_duplicate_groups(spark, odd_corpus)
    ) == brute_force_near_duplicates(EDGE_CASE_ROWS)


def test_supports_single_word_shingles(odd_docs):
    result_df = cluster_near_duplicates(odd_docs, shingle_words=1, max_distance=0).drop(
        "component_id"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, signed(compute_reference_simhash(text, 1)))
        for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_finds_each_pair_within_hamming_distance_exactly_once(spark, distance):
    rng, fingerprints = Random(distance), set()
    for centre in [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(10)]]:
        bit_positions = [0, 63, *rng.sample(range(1, 63), 5)]
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bit_positions, n % 4))
            for n in range(60)
        }
    fingerprints_df = spark.createDataFrame(
        [(signed(bits),) for bits in fingerprints], "fingerprint long"
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    actual = find_similar_pairs(fingerprints_df, distance).collect()
    assert sorted(map(sorted, actual)) == sorted(
        sorted(map(signed, pair)) for pair in expected
    )


def test_connected_components_span_partitions(spark, tiny_chunks):
    chain = Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, n) for n in range(100, 120)],
        (7, 7),
        (300, 300),
    ]
    edges_df = spark.createDataFrame(
        Random(1).sample(edges, len(edges)), "a long, b long"
    )
    expected = [(n, -20) for n in range(-19, 20)] + [
        (n, 100) for n in [*range(101, 120), 150]
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == sort_rows(expected)


def test_large_cluster_is_deduplicated_to_one_document(spark):
    text = generate_text(0, 20_000)
    rows = [(n, generate_text(1)) for n in range(3000, 100, -1)]
    rows += [(5, text + " more"), (6, text), (7, "b")]
    assert collect_sorted_rows(
        drop_near_duplicates(make_documents_df(spark, rows)).select("doc_id")
    ) == sort_rows([(5,), (7,), (101,)])


def test_deduplication_preserves_schema_and_removes_duplicate_rows(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (2, 3)}
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        expected
    )


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_rejects_unsupported_max_distance(no_docs):
    with pytest.raises(ValueError, match="max_distance"):
        cluster_near_duplicates(no_docs, max_distance=4)
