"""Cross-document line deduplication using only built-in DataFrame functions.

Duplicates are identified by line hash rather than by text. The hashes are range-partitioned and sorted
by document and position, so the first row for each hash is the occurrence to keep. The result is one
compressed bitmap per document, which :func:`apply_bitmaps` uses to rebuild the text.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count_distinct,
    dense_rank,
    desc_nulls_last,
    first,
    getbit,
    length,
    lit,
    lower,
    map_from_entries,
    map_values,
    max_by,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tickflow.functions.columns import bind_once, evaluate_once
from tickflow.llm.corpus import (
    join_on_row_key,
    row_key,
    unique_column_name,
    text_or_empty,
)
from tickflow.settings import require_positive
from tickflow.workspace import materialize

# Use two 64-bit hashes because a single one would produce collisions on a very large corpus.
_HASH_COLUMNS = ["hash", "check_hash"]
# Minimum sampled count for a hot key. The sample targets twice this many lines per partition.
_HOT_KEY_SAMPLE_THRESHOLD = 50


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for dropping duplicate lines.

    Texts are split on ``\\n``. A line's dedup key is the line with ASCII whitespace trimmed and A-Z
    lowercased. A key of at least ``min_key_chars`` code points that appears in at least
    ``min_documents`` documents is kept only in the one with the largest ``doc_id``. That document keeps
    every occurrence, or only the first if ``keep_repeats`` is false. Rows with the same ``doc_id`` count
    as one document, as do all rows with a null id, which rank last.
    """

    min_key_chars: int = 40
    min_documents: int = 5
    keep_repeats: bool = True

    def __post_init__(self) -> None:
        require_positive(min_documents=self.min_documents)


def remove_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove duplicate lines from ``text`` according to ``rule``; see :func:`apply_bitmaps`."""
    return apply_bitmaps(docs, materialize(build_keep_bitmaps(docs, rule)))


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return ``row_key`` and ``keep_bitmap`` for each document with at least one dropped line.

    Line ``i`` is kept if bit ``i % 64`` of ``keep_bitmap[i // 64]`` is set. Blocks that keep all 64 lines
    are omitted from the map, and documents with no dropped lines are omitted from the result.
    """
    occurrences = materialize(_line_occurrences(docs, rule.min_key_chars))
    hot_keys = broadcast(materialize(_find_hot_keys(occurrences)))
    ranked = _rank_in_sorted_runs(
        occurrences.join(hot_keys, _HASH_COLUMNS, "left_anti")
    ).unionByName(
        _rank_hot_keys(occurrences.join(hot_keys, _HASH_COLUMNS, "left_semi"))
    )
    should_keep = col("doc_id").eqNullSafe(col("first.doc_id"))
    if not rule.keep_repeats:
        should_keep &= col("position") == col("first.position")
    duplicates = ranked.filter(
        (col("n_documents") >= rule.min_documents) & ~should_keep
    )

    bit = call_function("shiftleft", lit(1).cast("bigint"), col("position") % 64)
    block = shiftright("position", 6).alias("block")
    blocks = duplicates.groupBy("doc_id", "text_hash", block).agg(
        bitwise_not(bit_or(bit)).alias("bits")
    )
    bitmap = map_from_entries(sort_array(collect_list(struct("block", "bits"))))
    return blocks.groupBy(struct("doc_id", "text_hash").alias("row_key")).agg(
        bitmap.alias("keep_bitmap")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Rebuild each document's ``text`` from its retained lines, and add ``n_lines`` and ``n_dropped``.

    A null or empty text counts as one empty line. If all lines are dropped, the row is kept with empty text.
    """
    bitmap_col_name = unique_column_name(docs, "keep_bitmap")
    bitmap = col(bitmap_col_name)

    def filter_lines(lines: Column) -> Column:
        blocks = sequence(lit(0), shiftright(size(lines), 6))
        return bind_once(
            transform(
                blocks, lambda block: coalesce(try_element_at(bitmap, block), lit(-1))
            ),
            lambda bits: F.filter(
                lines, lambda _, i: getbit(bits[shiftright(i, 6)], i % 64) == 1
            ),
        )

    def add_unset_bit_count(acc: Column, bits: Column) -> Column:
        return acc + bit_count(bitwise_not(bits))

    zero = lit(0).cast("bigint")
    columns = {
        "text": when(bitmap.isNull(), text_or_empty()).otherwise(
            array_join(bind_once(_split_lines(), filter_lines), "\n")
        ),
        "n_lines": size(_split_lines()).cast("bigint"),
        "n_dropped": coalesce(
            aggregate(map_values(bitmap), zero, add_unset_bit_count), zero
        ),
    }
    return (
        join_on_row_key(docs, bitmaps, bitmap_col_name)
        .withColumns(columns)
        .drop(bitmap_col_name)
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _line_occurrences(docs: DataFrame, min_key_chars: int) -> DataFrame:
    keyed_docs = docs.select(row_key().alias("row_key"), "text")
    lines = keyed_docs.select(
        "row_key.*", posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = lines.withColumn(
        "line", evaluate_once(btrim("line", lit(string.whitespace)))
    )
    # lower() is much faster than translate(), but also changes non-ASCII letters, so use it only on ASCII lines.
    dedup_key = when(octet_length("line") == length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    normalized = trimmed.filter(length("line") >= min_key_chars).withColumn(
        "line", dedup_key
    )
    return normalized.withColumns(
        {"hash": xxhash64("line"), "check_hash": xxhash64(lit(1), "line")}
    ).drop("line")


def _find_hot_keys(occurrences: DataFrame) -> DataFrame:
    """Find skewed keys that would each fill at least half a partition. There are at most two per partition.

    Sampling only affects how the work is distributed, not which lines are dropped.
    """
    n_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(
        1.0, 2 * _HOT_KEY_SAMPLE_THRESHOLD * n_partitions / max(1, occurrences.count())
    )
    key_counts = (
        occurrences.select(*_HASH_COLUMNS)
        .sample(fraction, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .count()
    )
    return key_counts.filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD).select(
        *_HASH_COLUMNS
    )


def _rank_in_sorted_runs(occurrences: DataFrame) -> DataFrame:
    """Add each key's top-ranked occurrence (``first``) and ``n_documents`` using window functions."""
    doc_id_desc = desc_nulls_last("doc_id")
    ordered = occurrences.repartitionByRange(*_HASH_COLUMNS).sortWithinPartitions(
        *_HASH_COLUMNS, doc_id_desc, "position"
    )
    key_window = Window.partitionBy(*_HASH_COLUMNS)
    running_window = key_window.orderBy(doc_id_desc, "position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = ordered.withColumns(
        {
            "first": first(struct("doc_id", "position")).over(running_window),
            "n_documents": dense_rank().over(key_window.orderBy(doc_id_desc)),
        }
    )
    return ranked.withColumn("n_documents", F.max("n_documents").over(key_window))


def _rank_hot_keys(occurrences: DataFrame) -> DataFrame:
    """Add ``first`` and ``n_documents`` for keys too large for one task, using partial aggregation to avoid skew."""
    first_occurrence = max_by(
        struct("doc_id", "position"), struct("doc_id", -col("position"))
    )
    key_stats = occurrences.groupBy(*_HASH_COLUMNS).agg(
        first_occurrence.alias("first"),
        count_distinct(struct("doc_id")).alias("n_documents"),
    )
    return occurrences.join(broadcast(key_stats), _HASH_COLUMNS)
