"""Test best-fit packing against a brute-force bin search and check the invariants of the packed corpus."""

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    write_corpus,
)
from tickflow.llm import queries
from tickflow.llm.packing import best_fit, pack_sequences

ITEMS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"
PIECE_STRATEGY = st.tuples(
    st.integers(1, 10),
    st.sampled_from(["a", "b", "c", None]),
    st.sampled_from([1, 2, 3, 4, None]),
)


def assert_valid_packing(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(
        (row for row in rows if row.n_tokens), key=lambda row: row.sequence_offset
    ):
        assert row.sequence_offset == sum(
            piece.n_tokens for piece in sequences[row.sequence_id]
        )
        assert row.sequence_offset + row.n_tokens <= capacity
        for column in ("source", "cluster"):
            assert row[column] is None or all(
                row[column] != piece[column] for piece in sequences[row.sequence_id]
            )
        sequences[row.sequence_id].append(row)
    return len(sequences)


@given(st.lists(PIECE_STRATEGY, min_size=1, max_size=30))
def test_best_fit_selects_tightest_compatible_bin(pieces):
    sizes, sources, clusters = zip(*pieces)
    group_counts = Counter(group for group in sources + clusters if group is not None)
    priority_groups = {
        group for group, count in group_counts.most_common(1) if count > 1
    }
    bins, expected = [], {}
    for i in sorted(
        range(len(pieces)),
        key=lambda i: (not priority_groups & set(pieces[i][1:]), -sizes[i]),
    ):
        piece_groups = set(pieces[i][1:]) - {None}
        candidates = [
            bin_id
            for bin_id, (used, bin_groups) in enumerate(bins)
            if used + sizes[i] <= 10 and not bin_groups & piece_groups
        ]
        bin_id = max(candidates, key=lambda bin_id: bins[bin_id][0], default=len(bins))
        used, bin_groups = bins[bin_id] if candidates else (0, set())
        bins[bin_id : bin_id + 1], expected[i] = [
            (used + sizes[i], bin_groups | piece_groups)
        ], (bin_id, used)
    assert dict(enumerate(best_fit(sizes, sources, clusters, 10))) == expected


def test_packs_all_tokens_efficiently_despite_source_skew(spark):
    rng = random.Random(19)
    sources = ["hot"] * 10 + [*"abcdefghijklmnopqrs", None]
    items = [
        (
            doc_id,
            1 + int(rng.expovariate(1 / 70)),
            rng.choice(sources),
            rng.randrange(400),
        )
        for doc_id in range(3000)
    ]
    items += [(3000, 25_000, "hot", None), (3001, 100, "a", 1), (3002, 0, "a", 1)]
    items += [(3003, None, None, None), (None, 7, "a", 1)]
    docs = with_conflicting_columns(
        spark.createDataFrame(items + items[:50], ITEMS_SCHEMA),
        "sequence_id",
        "first_token",
    )
    rows = pack_sequences(docs, capacity=100, shard_pieces=1000).collect()

    pieces_by_doc = defaultdict(list)
    for row in rows:
        pieces_by_doc[row.doc_id].append((row.first_token, row.n_tokens))
    for doc_id, size, _, _ in items:
        assert sorted(pieces_by_doc[doc_id]) == (
            [(start, min(100, size - start)) for start in range(0, size or 0, 100)]
            or [(0, 0)]
        )
    assert sum(row.n_tokens for row in rows) > 0.98 * 100 * assert_valid_packing(
        rows, 100
    )
    assert set(
        pack_sequences(docs.repartition(5), capacity=100, shard_pieces=1000).collect()
    ) == set(rows)


def test_query_packs_edge_case_documents_and_separates_duplicates(spark, tmp_path):
    rng = random.Random(20)
    docs = with_edge_case_rows(
        [
            *(generate_text(rng, 50) for _ in range(10)),
            generate_text(rng, 20_000),
            *["a copy"] * 5,
        ]
    )
    rows = queries.packed_sequences(
        spark, write_corpus(tmp_path / "odd", documents=docs)
    ).collect()
    assert_valid_packing(rows, queries.SEQUENCE_TOKENS)
    assert sum(row.first_token == 0 for row in rows) == len(set(docs))
    assert len({row.sequence_id for row in rows if row.doc_id in range(11, 16)}) == 5
    assert (
        queries.packed_sequences(spark, write_corpus(tmp_path / "empty")).count() == 0
    )
