"""Test SimHash fingerprints, similar pairs and clusters against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    ascii_lower,
    make_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
    write_corpus,
)
from tests.support.tables import assert_same_rows
from tickflow.llm import queries
from tickflow.llm.simhash import drop_near_duplicates, find_similar_pairs


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), fingerprint, cluster in zip(rows, fingerprints, clusters):
        min_doc_id = min({rows[member][0] for member in cluster} - {None}, default=None)
        yield min(cluster), dict(
            doc_id=doc_id, fingerprint=f"{fingerprint:016x}", component_id=min_doc_id
        )


def make_corpus():
    rng = random.Random(5)
    texts = [generate_text(rng, rng.randrange(3, 40)) for _ in range(30)]
    words = generate_text(rng, 400).split()
    # Each version differs from the previous one by a single word, so later versions drift far from the first.
    for _ in range(60):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        texts.append(" ".join(words))
    return [
        *with_edge_case_rows([*texts, texts[0].upper(), generate_text(rng, 20_000)]),
        (None, "only without an id"),
    ]


def test_query_matches_brute_force_clustering(spark, tmp_path):
    expected = [row for _, row in reference_clusters(make_corpus())]
    assert (
        len({row["fingerprint"] for row in expected})
        > len({row["component_id"] for row in expected}) + 10
    )
    assert_same_rows(
        queries.near_duplicates(spark, write_corpus(tmp_path, documents=make_corpus())),
        expected,
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(1, None), (2, None), (2, 3), (3, 8), (4, None)]
)
def test_finds_each_similar_pair_once_even_in_skewed_buckets(
    spark, max_distance, bucket_rows
):
    rng = random.Random(6)
    centres = [0, -1, rng.getrandbits(63), -rng.getrandbits(63)]
    bit_masks = [*(1 << bit for bit in (0, 1, 7, 30, 31, 32, 33, 50, 62)), -(1 << 63)]
    fingerprints = {
        rng.choice(centres) ^ sum(rng.sample(bit_masks, rng.randrange(4)))
        for _ in range(250)
    }
    pairs = find_similar_pairs(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"),
        max_distance,
        bucket_rows,
    )
    expected = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs.collect()) == expected


def test_keeps_exactly_one_row_per_cluster(spark):
    docs = with_conflicting_columns(
        make_df(spark, "documents", make_corpus()), "fingerprint", "group", "copy"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [
        row["component_id"] for row in dict(reference_clusters(make_corpus())).values()
    ]
    assert_same_rows(
        deduplicated.select("doc_id", "copy"),
        (dict(doc_id=doc_id, copy="mine") for doc_id in expected_ids),
    )


def test_empty_table_produces_no_clusters(spark, tmp_path):
    assert queries.near_duplicates(spark, write_corpus(tmp_path)).count() == 0
