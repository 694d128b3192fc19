"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi, Punjani
and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). The search is exact. It runs
on distinct fingerprints, so any number of exact duplicates is processed as a single row.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    split,
    struct,
)

from tickflow.llm.corpus import row_key, unique_column_name
from tickflow.llm.text import map_texts, offsets_to_segment_ids, split_words
from tickflow.operators.components import connected_components
from tickflow.operators.joins import join_hot_keys
from tickflow.settings import SettingError, require_positive
from tickflow.workspace import materialize

_SEED = 42
_SEGMENTS = (range(0, 32), range(32, 64))
_MAX_DISTANCE = 4
_CHUNK_BYTES = 512 * 1024


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column as a signed integer.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; repeated shingles
    count each time. A bit is 1 if it is set in the XXH64 of more than half of the shingles, so a tie gives 0.
    A text with fewer words forms a single shingle, and a text with no words has fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)
    return map_texts(
        partial(_compute_fingerprints, shingle_words), "bigint", _CHUNK_BYTES
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id`` for every row.

    Groups are the connected components of the graph linking fingerprints within Hamming distance
    ``max_distance``. ``group`` is the component's minimum fingerprint and ``component_id`` its minimum
    ``doc_id``, which is null only if all of its ids are null.
    """
    rows = docs.select(
        row_key().alias("row_key"), fingerprint(shingle_words).alias("fingerprint")
    )
    rows = materialize(rows.select("row_key.*", "fingerprint"))
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    edges = materialize(
        find_similar_pairs(fingerprints.select("fingerprint"), max_distance)
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    members = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "group", coalesce("root", "fingerprint")
    )
    component_ids = members.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    labels = join_hot_keys(members, component_ids, ["group"]).select(
        "fingerprint", "group", "component_id"
    )
    return rows.join(materialize(labels), "fingerprint").select(
        *rows.columns, "group", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group, with the minimum ``doc_id``, even if that row has exact duplicates."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "row_key")
    row_number_col = unique_column_name(docs, "copy")
    min_id_rows = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    keys_to_keep = materialize(
        min_id_rows.groupBy("group")
        .agg(F.min(struct("doc_id", "text_hash")).alias(key_col))
        .select(key_col)
    )
    # Matching the join key types exactly lets the deduplication window reuse the join's shuffle of the texts.
    matched = docs.withColumn(
        key_col, row_key().cast(keys_to_keep.schema[key_col].dataType)
    ).join(keys_to_keep.hint("shuffle_hash"), key_col)
    ranked = matched.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    )
    return ranked.filter(col(row_number_col) == 1).drop(key_col, row_number_col)


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_rows: int | None = None
) -> DataFrame:
    """Return each pair (``fingerprint``, ``other``) of distinct fingerprints within ``max_distance`` bits, once.

    A matching pair must be close in at least one 32-bit segment, so each segment is indexed in its own
    table. Every fingerprint probes the keys within a small Hamming radius of its own key, and the
    candidates are then verified against the full Hamming distance.

    Buckets larger than ``bucket_rows`` are not scanned. Instead, the possible neighbours in the bucket are
    enumerated and looked up. The default threshold picks the cheaper strategy, so the work per
    fingerprint is bounded regardless of skew.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise SettingError(
            f"max_distance must be 0 to {_MAX_DISTANCE}, not {max_distance}"
        )
    low_bits, high_bits = _SEGMENTS
    radius = max_distance // 2
    pair_dfs = [
        _find_pairs_in_segment(
            fingerprints, low_bits, high_bits, radius, max_distance, bucket_rows
        )
    ]
    if max_distance > 0:
        # Pairs missed by the first table exceed its radius in the low bits, which limits their distance in the high bits.
        exceeds_radius = (
            _hamming_distance(
                _apply_bitmask("fingerprint", low_bits),
                _apply_bitmask("other", low_bits),
            )
            > radius
        )
        high_pairs = _find_pairs_in_segment(
            fingerprints,
            high_bits,
            low_bits,
            max_distance - radius - 1,
            max_distance,
            bucket_rows,
        )
        pair_dfs.append(high_pairs.filter(exceeds_radius))
    return reduce(DataFrame.unionByName, pair_dfs)


def _find_pairs_in_segment(
    fingerprints: DataFrame,
    segment: range,
    other_segment: range,
    radius: int,
    max_distance: int,
    bucket_rows: int | None,
) -> DataFrame:
    """Find the pairs within ``max_distance`` that differ in at most ``radius`` bits of ``segment``."""
    bucket_rows = bucket_rows or sum(
        math.comb(len(other_segment), n_flips) for n_flips in range(max_distance + 1)
    )
    index = fingerprints.select(
        _apply_bitmask("fingerprint", segment).alias("key"),
        col("fingerprint").alias("other"),
    )
    hot_keys = materialize(
        index.groupBy("key").count().filter(col("count") > bucket_rows).select("key")
    )

    query = col("fingerprint")
    candidate = col("other")
    flip_mask = col("flipped")
    query_key = _apply_bitmask("fingerprint", segment)
    probes = fingerprints.withColumn(
        "flipped", explode(_hamming_ball_masks(segment, radius))
    )
    # Probe only from the higher key, so each pair of buckets is compared once.
    probes = probes.withColumn("key", query_key.bitwiseXOR(flip_mask)).filter(
        col("key") <= query_key
    )
    is_canonical_pair = (flip_mask != 0) | (candidate < query)

    candidates = probes.join(index.join(hot_keys, "key", "left_anti"), "key")
    pairs = candidates.filter(
        is_canonical_pair & (_hamming_distance(query, candidate) <= max_distance)
    ).select("fingerprint", "other")
    if hot_keys.isEmpty():
        return pairs
    remaining_masks = array(
        *(
            _hamming_ball_masks(other_segment, max_distance - n_flips)
            for n_flips in range(radius + 1)
        )
    )[bit_count(flip_mask)]
    neighbours = probes.join(hot_keys, "key", "left_semi").withColumn(
        "further", explode(remaining_masks)
    )
    neighbours = neighbours.withColumn(
        "other", query.bitwiseXOR(flip_mask).bitwiseXOR(col("further"))
    )
    return pairs.unionByName(
        neighbours.filter(is_canonical_pair)
        .join(index, "other", "left_semi")
        .select(*pairs.columns)
    )


def _bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _apply_bitmask(col_name: str, bits: range) -> Column:
    return col(col_name).bitwiseAND(lit(_bitmask(bits)))


def _hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def _hamming_ball_masks(bits: range, radius: int) -> Column:
    """Return a constant array of all masks with at most ``radius`` of the given bits set."""
    masks = (
        _bitmask(flipped_bits)
        for n_flips in range(radius + 1)
        for flipped_bits in combinations(bits, n_flips)
    )
    return split(lit(" ".join(map(str, masks))), " ").cast("array<bigint>")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    text_ids, positions = offsets_to_segment_ids(offsets), np.arange(len(words))
    starts = np.flatnonzero(
        (positions + shingle_words <= offsets[text_ids + 1])
        | (positions == offsets[text_ids])
    )
    text_ids = text_ids[starts]
    n_remaining = offsets[text_ids + 1] - starts
    shifted_words = [
        words.take(pa.array(starts + shift, mask=shift >= n_remaining))
        for shift in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *shifted_words, " ", null_handling="skip"
    ).cast(pa.binary())
    hashes = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)

    n_shingles = np.bincount(text_ids, minlength=len(texts))[:, None]
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hash_bytes.T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
