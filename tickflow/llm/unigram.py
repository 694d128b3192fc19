"""A smoothed unigram model, used as the baseline for language model scores.

Each text is tokenized into words with ASCII lower-casing, followed by one end token. The vocabulary
grows with the corpus, so it is kept in a table. Only the most frequent words are broadcast; they cover
most tokens and include every word that would be a hot key. Rare words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    when,
)

from tickflow.llm.text import (
    Words,
    to_list_array,
    sizes_to_offsets,
    chunk_texts,
    map_texts,
    offsets_to_segment_ids,
    split_words,
)
from tickflow.workspace import materialize

SMOOTHING = 0.5
# Count words in large chunks so that fewer partial counts are shuffled.
_COUNT_CHUNK_BYTES = 16 * 1024**2


@dataclass(frozen=True)
class UnigramModel:
    """Exact token counts: ``n_tokens`` total tokens, ``n_types`` distinct tokens and ``n_texts`` end tokens."""

    n_tokens: int
    n_types: int
    n_texts: int
    frequent: Broadcast
    rare: DataFrame

    def score(self, docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return ``passthrough_cols`` plus ``n_tokens``, ``n_known`` and ``base_score`` for every row.

        ``n_known`` counts the tokens seen in training. ``base_score`` is the sum over all tokens of
        ``log10((count + 0.5) / (n_tokens + 0.5 * (n_types + 1)))``.
        """
        lookup_result = map_texts(
            partial(_look_up_frequent, self.frequent),
            "n_words bigint, log_counts double, rare array<string>",
        )
        doc_stats = docs.select(
            struct(*passthrough_cols).alias("carried"), lookup_result.alias("words")
        )
        # Materialize so that the generated row IDs are stable.
        doc_stats = materialize(
            doc_stats.select(
                "carried", "words.*", monotonically_increasing_id().alias("row")
            )
        )
        rare_stats = (
            doc_stats.select("row", explode("rare").alias("word"))
            .join(self.rare, "word")
            .groupBy("row")
            .agg(
                count("*").alias("found"),
                F.sum(log10(col("count") + SMOOTHING)).alias("found_log_counts"),
            )
        )
        joined = (
            doc_stats.withColumn("rare", size("rare"))
            .join(rare_stats, "row", "left")
            .fillna(0, rare_stats.columns)
        )
        n_tokens = col("n_words") + 1
        n_unknown = col("rare") - col("found")
        log_numerator = (
            col("log_counts")
            + col("found_log_counts")
            + n_unknown * math.log10(SMOOTHING)
            + math.log10(self.n_texts + SMOOTHING)
        )
        return joined.select(
            "carried.*",
            n_tokens.alias("n_tokens"),
            (col("n_words") - n_unknown + int(self.n_texts > 0)).alias("n_known"),
            (
                log_numerator
                - n_tokens * math.log10(self.n_tokens + SMOOTHING * (self.n_types + 1))
            ).alias("base_score"),
        )


def train_unigram_model(
    docs: DataFrame, max_frequent_words: int = 2**19
) -> UnigramModel:
    """Count the tokens of all rows, including duplicates. At most ``max_frequent_words`` are broadcast."""
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "word string, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Bucket counts on a log scale, four buckets per doubling. The end token (null word) gets a null bucket.
    bucket = when(col("word").isNotNull(), floor(4 * log2("count")))
    histogram = counts.groupBy(bucket.alias("step")).agg(
        count("*").alias("types"), F.sum("count").alias("tokens")
    )
    bucket_stats = {row.step: row for row in histogram.collect()}

    min_frequent_bucket, n_frequent = 0, 0
    for bucket_id in sorted(bucket_stats.keys() - {None}, reverse=True):
        n_frequent += bucket_stats[bucket_id].types
        if n_frequent > max_frequent_words:
            min_frequent_bucket = bucket_id + 1
            break
    is_frequent = (bucket >= min_frequent_bucket) & (octet_length("word") <= 64)
    frequent = counts.filter(is_frequent).toArrow()
    lookup_table = (
        frequent["word"].combine_chunks(),
        np.log10(frequent["count"].to_numpy() + SMOOTHING),
    )
    return UnigramModel(
        n_tokens=sum(row.tokens for row in bucket_stats.values()),
        n_types=sum(row.types for row in bucket_stats.values()),
        n_texts=bucket_stats[None].tokens if None in bucket_stats else 0,
        frequent=docs.sparkSession.sparkContext.broadcast(lookup_table),
        rare=counts.filter(~is_frequent),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunk_texts(batch["text"], _COUNT_CHUNK_BYTES):
            words, _ = split_words(pc.ascii_lower(texts))
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
        yield pa.record_batch(
            {"word": pa.nulls(1, pa.string()), "count": [batch.num_rows]}
        )


def _look_up_frequent(frequent: Broadcast, texts: pa.Array) -> pa.Array:
    frequent_words, log_counts = frequent.value
    words = Words.verbatim(pc.ascii_lower(texts))
    positions = words.positions_in(frequent_words)[words.ids]
    is_rare = positions < 0
    fields = {
        "n_words": np.diff(words.bounds),
        "log_counts": pa.array(
            np.bincount(
                offsets_to_segment_ids(words.bounds)[~is_rare],
                log_counts[positions[~is_rare]],
                len(texts),
            ),
            pa.float64(),
        ),
        "rare": to_list_array(
            words.vocabulary.take(words.ids[is_rare]),
            sizes_to_offsets(is_rare)[words.bounds],
        ),
    }
    return pa.record_batch(fields).to_struct_array()
