"""Best-fit packing of documents into training sequences, with related documents in separate sequences.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024), and Gendreau, Laporte and Semet,
"Heuristics and Lower Bounds for the Bin Packing Problem with Conflicts" (2004).

Pieces are hash-partitioned into shards of bounded size, which are packed in parallel. This avoids skew
from a dominant source, a large duplicate cluster or a very long document.
"""

import bisect
import math
from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickflow.llm.corpus import text_or_empty
from tickflow.llm.tokenizing import Vocabulary, count_tokens
from tickflow.settings import require_positive
from tickflow.workspace import materialize


@dataclass
class _Bin:
    """A sequence being packed. Bit ``i`` of a bitmap is set if the bin contains the shard's ``i``-th source or cluster."""

    used: int = 0
    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    cluster: Column | None = None,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``, ``source``) and pack them; see :func:`pack_sequences`.

    Every document ends with one separator token, so a null or empty text counts as one token. ``cluster``
    identifies each document's duplicate cluster, such as its SimHash component. By default, documents
    with identical text form a cluster.
    """
    cluster = xxhash64(text_or_empty()) if cluster is None else cluster
    n_tokens = count_tokens([vocabulary])[0] + 1
    token_counts = docs.select(
        "doc_id", "source", cluster.alias("cluster"), "text"
    ).withColumn("n_tokens", n_tokens)
    return pack_sequences(token_counts, capacity)


def pack_sequences(
    docs: DataFrame, capacity: int, shard_pieces: int = 4096
) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``n_tokens``, ``source``, ``cluster``) to a sequence.

    Only documents longer than ``capacity`` tokens are split, into full-length pieces and a remainder.
    Each sequence has at most ``capacity`` tokens, one piece per source and one piece per duplicate
    cluster. A null source or cluster never conflicts.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``first_token`` (offset in the document),
    ``n_tokens``, ``sequence_id`` and ``sequence_offset``. A document with a null or non-positive token
    count produces one row with 0 tokens and no sequence. Rows are deduplicated on the four input
    columns; other columns are ignored. Ties are broken by ``doc_id``, so the result does not depend on
    input order or partitioning.
    """
    require_positive(capacity=capacity, shard_pieces=shard_pieces)
    n_tokens = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("n_tokens")
    distinct_docs = materialize(
        docs.select("doc_id", "source", "cluster", n_tokens).distinct()
    )
    start_offsets = sequence(
        lit(0).cast("bigint"), greatest(col("n_tokens") - 1, lit(0)), lit(capacity)
    )
    pieces = distinct_docs.select(
        "doc_id",
        "source",
        "cluster",
        explode(start_offsets).alias("first_token"),
        "n_tokens",
    ).withColumn("n_tokens", least(col("n_tokens") - col("first_token"), lit(capacity)))
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    sort_keys = [(name, "ascending") for name in pieces.columns]

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(sort_keys)
        placements = best_fit(
            *(shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")),
            capacity,
        )
        base_id = key[0].as_py() << 32
        sequence_ids = pa.array(
            [base_id + placement[0] if placement else None for placement in placements],
            pa.int64(),
        )
        offsets = pa.array(
            [placement[1] if placement else None for placement in placements],
            pa.int64(),
        )
        return shard.append_column("sequence_id", sequence_ids).append_column(
            "sequence_offset", offsets
        )

    schema = f"{pieces.schema.toNullable().toDDL()}, sequence_id bigint, sequence_offset bigint"
    return pieces.groupBy(pmod(xxhash64(*pieces.columns), lit(n_shards))).applyInArrow(
        pack_shard, schema
    )


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int] | None]:
    """Return the bin index and offset of each piece, or ``None`` for an empty piece.

    Pieces from the largest source or cluster are placed first, since each needs its own bin anyway.
    The rest follow in descending size order. Each is assigned to the conflict-free bin with the least
    remaining capacity that fits it, with ties going to the oldest bin. If none fits, a new bin is opened.
    """
    source_bits = _conflict_bits(sources)
    cluster_bits = _conflict_bits(clusters)
    largest_group_bits = max(source_bits, cluster_bits, key=lambda bits: bits.count(1))
    bins = []
    bins_by_free_space = []
    placements = [None] * len(sizes)
    for piece_idx in sorted(
        range(len(sizes)), key=lambda i: (largest_group_bits[i] != 1, -sizes[i])
    ):
        size = sizes[piece_idx]
        source_bit = source_bits[piece_idx]
        cluster_bit = cluster_bits[piece_idx]
        if not size:
            continue
        search_start = (
            len(bins_by_free_space)
            if largest_group_bits[piece_idx] == 1
            else bisect.bisect_left(bins_by_free_space, (size, 0))
        )
        for candidate_idx in range(search_start, len(bins_by_free_space)):
            bin_idx = bins_by_free_space[candidate_idx][1]
            if not (
                bins[bin_idx].sources & source_bit
                or bins[bin_idx].clusters & cluster_bit
            ):
                del bins_by_free_space[candidate_idx]
                break
        else:
            bin_idx = len(bins)
            bins.append(_Bin())
        target_bin = bins[bin_idx]
        placements[piece_idx] = (bin_idx, target_bin.used)
        target_bin.used += size
        target_bin.sources |= source_bit
        target_bin.clusters |= cluster_bit
        if target_bin.used < capacity:
            bisect.insort(bins_by_free_space, (capacity - target_bin.used, bin_idx))
    return placements


def _conflict_bits(groups: Sequence[Hashable]) -> list[int]:
    """Assign each multi-piece group a unique bit, the lowest to the largest group. Singletons and nulls get 0."""
    group_sizes = Counter(group for group in groups if group is not None).most_common()
    bit_by_group = {
        group: 1 << rank for rank, (group, size) in enumerate(group_sizes) if size > 1
    }
    return [bit_by_group.get(group, 0) for group in groups]
