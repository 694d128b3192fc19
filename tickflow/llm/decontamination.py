"""Detect benchmark items in training documents, including edited or paraphrased copies.

The search uses seed-and-extend. Rare n-grams from the items are joined to the documents, and the passage
around each hit is aligned with its item using the Smith-Waterman algorithm (1981). Case,
punctuation and whitespace are ignored.

An n-gram is rare if its words are unlikely to co-occur by chance, based on corpus-wide unigram counts.
The n-gram's own count is unreliable, since an item that has leaked a million times would look common.

Items are broadcast in blocks of bounded size and joined to the documents map-side. No text is
shuffled, and a passage shared by many documents does not become a hot key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tickflow.llm.corpus import (
    join_on_row_key,
    row_key,
    unique_column_name,
    text_or_empty,
)
from tickflow.llm.text import (
    Words,
    sizes_to_offsets,
    chunk_texts,
    map_texts,
    offsets_to_segment_ids,
    hash_uint64,
)
from tickflow.settings import SettingError, require_positive
from tickflow.workspace import materialize

# An alignment gains MATCH per matching word and loses EDIT per substitution, deletion or insertion.
MATCH, EDIT = 2, 1

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a copy of a benchmark item.

    The alignment must reach ``min_similarity`` of a perfect score. This threshold is capped at the score of
    ``sure_words`` matching words, but is never below that of ``min_words`` matching words, or of the whole
    item if it is shorter. Items with fewer than ``min_item_words`` words are too generic and are ignored.

    At each word of an item, the seed is the shortest n-gram that reaches ``seed_bits`` of surprisal or
    ``min_words`` words. A passage that shares no seed with an item is not aligned with it.
    """

    min_similarity: float = 0.4
    min_words: int = 8
    sure_words: int = 13
    min_item_words: int = 5
    seed_bits: float = 22.0

    def __post_init__(self) -> None:
        if min(self.min_words, self.min_item_words) < 2:
            raise SettingError("min_words and min_item_words must be at least 2")

    def required_score(self, item_length: int) -> float:
        """Return the minimum alignment score for a copy of an item with ``item_length`` words."""
        return MATCH * min(
            item_length,
            max(
                self.min_words, min(self.min_similarity * item_length, self.sure_words)
            ),
        )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Return one row for each document and each item of ``benchmark_df`` (``item_id``, ``text``) it contains.

    The columns are ``row_key``, ``doc_id``, ``item_id``, and the best alignment's ``score``, ``similarity``
    (1 for a verbatim copy), ``first_word`` and ``last_word`` (zero-based positions in the document).
    Ties resolve to the first alignment. Items are deduplicated, an item without an id is reported
    with a null id, and null or empty texts match nothing.

    The corpus is scanned twice for every ``block_bytes`` of items.
    """
    require_positive(block_bytes=block_bytes)
    items_df = benchmark_df.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    leak_dfs = [
        _search_block(docs_df, items_df.where(block_id == i).toArrow(), rule)
        for i in range(n_blocks)
    ]
    return reduce(DataFrame.unionByName, leak_dfs)


def mark_leaks(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the fields of each document's best leak (null if it has none).

    The best leak has the highest score, with ties broken by the highest ``item_id``.
    """
    best_leak = max_by(
        struct(*_LEAK_TYPE.names),
        struct("score", "item_id", "similarity", "first_word", "last_word"),
    )
    summary = struct(
        best_leak.alias("best"), count_distinct(struct("item_id")).alias("n_items")
    )
    summary_col = unique_column_name(docs_df, "summary")
    columns = {
        "contaminated": col(summary_col).isNotNull(),
        "n_items": coalesce(col(summary_col)["n_items"], lit(0)),
        **{field: col(summary_col)["best"][field] for field in _LEAK_TYPE.names},
    }
    return (
        join_on_row_key(docs_df, leaks_df.groupBy("row_key").agg(summary), summary_col)
        .withColumns(columns)
        .drop(summary_col)
    )


def drop_leaks(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return the uncontaminated documents, unchanged."""
    key_col = unique_column_name(docs_df, "row_key")
    leak_keys_df = materialize(
        leaks_df.select(col("row_key").alias(key_col)).distinct()
    )
    return (
        docs_df.withColumn(key_col, row_key())
        .join(leak_keys_df, key_col, "left_anti")
        .drop(key_col)
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its exclusive end word offsets in the item and the passage."""
    gap_penalties = EDIT * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, start=1):
        match_scores = np.where(passage == word, MATCH, -EDIT)
        row[1:] = np.maximum(np.maximum(row[:-1] + match_scores, row[1:] - EDIT), 0)
        # A cumulative maximum, offset by the gap penalties, handles all gaps within the row in one pass.
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best


def _search_block(docs_df: DataFrame, items: pa.Table, rule: LeakRule) -> DataFrame:
    sc = docs_df.sparkSession.sparkContext
    words = Words.normalized(items["text"].combine_chunks())
    seeds = _choose_seeds(words, _compute_surprisal(docs_df, words.vocabulary), rule)
    broadcast_index = sc.broadcast(
        (
            items["item_id"].to_pylist(),
            words.vocabulary,
            words.ids,
            words.bounds,
            *seeds,
        )
    )
    leaks = map_texts(
        partial(_search_texts, broadcast_index, rule),
        from_arrow_type(pa.list_(_LEAK_TYPE)),
    )
    per_document_df = docs_df.select(row_key().alias("row_key"), leaks.alias("leaks"))
    leaks_df = materialize(
        per_document_df.select("row_key", "row_key.doc_id", inline("leaks"))
    )
    broadcast_index.unpersist()
    return leaks_df


def _compute_surprisal(docs_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the surprisal in bits of each word in ``vocabulary``, based on its relative frequency in the corpus."""
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Index 0 counts all out-of-vocabulary words.
        counts = np.zeros(len(broadcast_vocab.value) + 1, np.int64)
        for batch in batches:
            for texts in chunk_texts(batch["text"]):
                words = Words.normalized(texts)
                counts += np.bincount(
                    words.positions_in(broadcast_vocab.value)[words.ids] + 1,
                    minlength=len(counts),
                )
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_words, "word bigint, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    )
    broadcast_vocab.unpersist()
    counts = np.ones(len(vocabulary) + 1)
    counts[totals["word"].to_numpy()] += totals["count"].to_numpy()
    # Apply a floor to the total word count, since a tiny corpus cannot show that a word is common.
    return np.log2(max(counts.sum(), 1e5) / counts[1:])


def _choose_seeds(
    items: Words, surprisal: np.ndarray, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted seed hashes, their word positions in the items, and a filter of their prefixes."""
    item_indices = offsets_to_segment_ids(items.bounds)
    cumulative_bits = np.concatenate(([0], np.cumsum(surprisal[items.ids])))
    item_lengths = np.diff(items.bounds)[item_indices]
    item_ends = items.bounds[item_indices + 1]
    prefix_filter = np.zeros(2 ** max(16, (16 * len(item_indices)).bit_length()), bool)
    positions = np.flatnonzero(item_lengths >= rule.min_item_words)
    hashes = _extend_hashes(np.uint64(1), items.ids[positions])
    seeds = []
    for length in range(2, rule.min_words + 1):
        in_bounds = positions + length <= item_ends[positions]
        positions = positions[in_bounds]
        hashes = _extend_hashes(hashes[in_bounds], items.ids[positions + length - 1])
        prefix_filter[_prefix_filter_slots(hashes, prefix_filter)] = True
        is_rare = (
            cumulative_bits[positions + length] - cumulative_bits[positions]
            >= rule.seed_bits
        )
        is_seed = is_rare | (
            length == np.minimum(item_lengths[positions], rule.min_words)
        )
        seeds.append((hashes[is_seed], positions[is_seed]))
        hashes = hashes[~is_seed]
        positions = positions[~is_seed]
    hashes, positions = map(np.concatenate, zip(*seeds))
    order = np.argsort(hashes)
    return hashes[order], positions[order], prefix_filter


def _extend_hashes(hashes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return hash_uint64(hashes + word_ids.astype(np.uint64))


def _prefix_filter_slots(hashes: np.ndarray, prefix_filter: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(prefix_filter).bit_length())).astype(np.intp)


@dataclass(frozen=True)
class _SeedIndex:
    """One block of benchmark items in :class:`Words` format, with their seeds."""

    item_ids: list[int | None]
    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    seed_keys: np.ndarray
    seed_places: np.ndarray
    prefixes: np.ndarray

    def hits(
        self, word_ids: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match n-grams against the seeds and return each hit's position in ``word_ids`` and in the items' words."""
        positions = np.flatnonzero(word_ids >= 0)
        hashes, length, matches = (
            _extend_hashes(np.uint64(1), word_ids[positions]),
            1,
            [(positions[:0], positions[:0])],
        )
        while len(positions):
            length += 1
            in_bounds = positions + length <= text_ends[positions]
            positions = positions[in_bounds]
            hashes = _extend_hashes(hashes[in_bounds], word_ids[positions + length - 1])
            is_candidate = self.prefixes[_prefix_filter_slots(hashes, self.prefixes)]
            hashes, positions = hashes[is_candidate], positions[is_candidate]
            left, right = (
                np.searchsorted(self.seed_keys, hashes, side)
                for side in ("left", "right")
            )
            hit_offsets = sizes_to_offsets(right - left)
            hit_indices = offsets_to_segment_ids(hit_offsets)
            matches.append(
                (
                    positions[hit_indices],
                    self.seed_places[
                        left[hit_indices]
                        + np.arange(len(hit_indices))
                        - hit_offsets[hit_indices]
                    ],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def passages(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, start, end) for each candidate span, merging overlapping spans."""
        segment_ids = offsets_to_segment_ids(offsets)
        positions, item_positions = self.hits(word_ids, offsets[segment_ids + 1])
        text_indices = segment_ids[positions]
        item_indices = np.searchsorted(self.bounds, item_positions, "right") - 1
        # Allow a copy up to twice as many words as the item has on each side of the seed.
        starts = np.maximum(
            positions - 2 * (item_positions - self.bounds[item_indices]),
            offsets[text_indices],
        )
        ends = np.minimum(
            positions + 2 * (self.bounds[item_indices + 1] - item_positions),
            offsets[text_indices + 1],
        )
        span = None
        for text_index, item_index, start, end in np.unique(
            np.column_stack((text_indices, item_indices, starts, ends)), axis=0
        ).tolist():
            if span and span[:2] == (text_index, item_index) and start <= span[3]:
                start, end = span[2], max(end, span[3])
            elif span:
                yield span
            span = (text_index, item_index, start, end)
        if span:
            yield span


def _search_texts(shared: Broadcast, rule: LeakRule, texts: pa.Array) -> pa.Array:
    index = _SeedIndex(*shared.value)
    words = Words.normalized(texts)
    word_ids = words.positions_in(index.vocabulary)[words.ids]
    best_leaks = [{} for _ in range(len(texts))]
    for text_index, item_index, start, end in index.passages(word_ids, words.bounds):
        item, passage = (
            index.ids[index.bounds[item_index] : index.bounds[item_index + 1]],
            word_ids[start:end],
        )
        previous_best = best_leaks[text_index].get(item_index)
        min_score = (
            previous_best["score"] + 1
            if previous_best
            else rule.required_score(len(item))
        )
        passage_words = set(passage.tolist())
        if MATCH * sum(word in passage_words for word in item.tolist()) < min_score:
            continue
        score, item_end, passage_end = align(item, passage)
        if score >= min_score:
            _, _, match_length = align(
                item[:item_end][::-1], passage[:passage_end][::-1]
            )
            match_end = start - int(words.bounds[text_index]) + passage_end
            values = (
                index.item_ids[item_index],
                score,
                score / (MATCH * len(item)),
                match_end - match_length,
                match_end - 1,
            )
            best_leaks[text_index][item_index] = dict(zip(_LEAK_TYPE.names, values))
    return pa.array(
        [list(leaks.values()) for leaks in best_leaks], pa.list_(_LEAK_TYPE)
    )
