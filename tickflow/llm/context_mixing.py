"""Text scoring with a logistic context mixing model.

See Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). Each text is
normalized by lowercasing A-Z, joining its words with spaces and appending an end-of-text byte. Each
bit is then predicted in four steps:

1. Each predictor looks up, in a hash table, how often 0 and 1 followed its context during training.
   The contexts are the last 0 to ``max_order`` bytes and the current word prefix. Long prefixes are
   almost always unseen, so they back off to their last two bytes.
2. A mixer computes a weighted sum of the predictors' logits. A gate selects the weights from the bit's
   position in its byte, the number of orders that have seen their context, and the word's frequency.
3. An adaptive probability map (APM) calibrates the mixer's output.
4. A final mixer is reset for each text and trained online while that text is scored. It only learns
   from bits that have already been scored, so the result is a valid probability.

Contexts are language-specific. Training uses each text's language label. Scoring detects the language
from the text's bytes alone and adds the cost of encoding the language ID.

Steps 1 to 3 depend only on a byte's *window*, a 64-bit integer that packs the byte, the preceding
``max_order`` bytes and, in the spare bits, the language ID and a hash of the word prefix. Training
therefore aggregates window counts for the whole corpus in one shuffle and fits on those counts, and
scoring evaluates each distinct window only once per chunk.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
)

from tickflow.llm.corpus import with_struct_fields
from tickflow.llm.optimize import sigmoid
from tickflow.llm.text import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    to_list_array,
    chunk_texts,
    map_texts,
    to_raw_bytes,
    hash_uint64,
    split_words,
)
from tickflow.settings import SettingError
from tickflow.workspace import materialize

# Spaces are the only whitespace in normalized text, so tab and newline are safe as padding and end markers.
_LEAD_IN, _END = "\t" * 7, "\n"
# Each table cell stores a count quantized to one byte: small counts are exact, the rest are within 7%.
_EXACT_COUNT_LIMIT = 32
_COUNT_LEVELS = np.concatenate(
    (
        np.arange(_EXACT_COUNT_LIMIT),
        np.geomspace(_EXACT_COUNT_LIMIT, 2**48, 256 - _EXACT_COUNT_LIMIT),
    )
)
# A context's confidence level is the number of these count thresholds it reaches.
_ORDER_GRADES = (2, _EXACT_COUNT_LIMIT)
_WORD_GRADES = (1, 3, 10, _EXACT_COUNT_LIMIT)
# A context's two cells are read as one 16-bit index into a lookup table of the log odds of a 1.
_ONES, _ZEROS = np.divmod(np.arange(2**16), 256)
_LOG_ODDS = (
    np.log((_COUNT_LEVELS[_ONES] + 0.1) / (_COUNT_LEVELS[_ZEROS] + 0.1))
    .clip(-12, 12)
    .astype(np.float32)
)
# Cap the word prefix length, since the number of longer prefixes would grow with the vocabulary.
_WORD_BYTES = 5
_LANGUAGES, _LANGUAGE_SHIFT = 16, np.uint64(60)
# The APM has an interpolation knot at every integer logit up to this magnitude.
_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _MAX_LOGIT + 1

_SHARD_WINDOWS = 2**16
_STEP_WINDOWS = 256
_MIXER_RATE, _MAP_RATE = 0.1, 0.02
_BLOCK_BYTES, _ADAPTATION_RATE = 512, 2e-4
# Cap the per-bit loss so the product of eight inverse probabilities fits in a double and needs only one log.
_MAX_NATS = np.full(8 * _BLOCK_BYTES, 80, np.float32)
_SLICE_WINDOWS, _SLICE_BYTES = 2048, 2**14
_PAGE_BITS = 16


@dataclass(frozen=True)
class _HashTableLayout:
    """Layout of the hash table, which holds ``2 ** table_bits`` pairs of 0-bit and 1-bit counts."""

    max_order: int
    table_bits: int

    @property
    def n_inputs(self) -> int:
        """The number of predictors: one per context order, ascending, followed by the word predictor."""
        return self.max_order + 2

    @property
    def n_gates(self) -> int:
        """The number of mixer weight sets."""
        return (len(_WORD_GRADES) + 2) * self.n_inputs ** len(_ORDER_GRADES) * 8

    def slots(self, windows: np.ndarray) -> np.ndarray:
        """Return each context's hash slot, indexed by predictor and window."""
        orders = np.arange(self.max_order + 1, dtype=np.uint64)[:, None]
        order_marker = np.uint64(1) << (8 * orders)
        language_bits = windows & _language_mask(self.max_order)
        word_context = windows & (
            _spare_bits_mask(self.max_order) | np.uint64(0xFFFF00)
        )
        contexts = np.vstack(
            (
                ((windows >> 8) & (order_marker - 1)) | order_marker | language_bits,
                ~word_context,
            )
        )
        return (hash_uint64(contexts) >> (64 - self.table_bits)).astype(np.intp)

    def cells(self, windows: np.ndarray) -> np.ndarray:
        """Return each observed bit's cell index by predictor, window and bit. ``index ^ 1`` counts the opposite bit."""
        return _cell_indices(self.slots(windows), windows)

    def gates(self, count_pairs: np.ndarray) -> np.ndarray:
        """Select each bit's weight set from the predictors' count pairs."""
        zeros, ones = count_pairs & 255, count_pairs >> 8
        totals = zeros + ones
        gates = sum(
            (totals[-1] >= threshold).astype(np.int16) for threshold in _WORD_GRADES
        )
        # Word counts exceed the highest order's only for short or very long words, or on a hash collision.
        gates[(zeros[-1] > zeros[-2]) | (ones[-1] > ones[-2])] = len(_WORD_GRADES) + 1
        for threshold in _ORDER_GRADES:
            gates = gates * self.n_inputs + (totals[:-1] >= threshold).sum(0, np.int16)
        return gates * 8 + np.arange(8)


@dataclass(frozen=True)
class _LanguageCosts:
    """Encoding costs, in nats, of each language ID and of each byte given the language."""

    name_costs: np.ndarray
    byte_costs: np.ndarray

    def choose(self, encoded_texts: pa.Array) -> np.ndarray:
        """Return the most likely language ID for each text, breaking ties by lowest ID."""
        data, offsets = to_raw_bytes(encoded_texts)
        byte_counts = [
            np.bincount(data[start + len(_LEAD_IN) : end], minlength=256)
            for start, end in pairwise(offsets)
        ]
        return np.array(
            [(self.name_costs + self.byte_costs @ row).argmin() for row in byte_counts]
        )


@dataclass(frozen=True)
class _Mixture:
    """Forward pass results, indexed by window and bit. Logits refer to the observed bit."""

    inputs: np.ndarray
    gates: np.ndarray
    signs: np.ndarray
    knots: np.ndarray
    upper_shares: np.ndarray
    refined: np.ndarray


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model whose size is bounded by ``max_table_bits``, regardless of corpus size."""

    predictors: _HashTableLayout
    languages: _LanguageCosts
    counts: Broadcast
    weights: np.ndarray
    corrections: np.ndarray

    def scores(self) -> Column:
        """Score the ``text`` column, returning a struct of ``n_bytes``, ``bits_per_byte`` and ``score``.

        ``score`` is the log10 probability of the text. ``n_bytes`` includes the end-of-text byte, so it
        is 1 for a null or empty text. Each text is scored independently.
        """
        return map_texts(
            self._score_chunk, "n_bytes bigint, bits_per_byte double, score double"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the fields of :meth:`scores` to every row."""
        return with_struct_fields(docs, self.scores())

    def mix(self, windows: np.ndarray, leave_out: bool = False) -> _Mixture:
        """Predict the bits of each window's last byte, using leave-one-out counts if ``leave_out`` is set."""
        prefixes = _bit_prefixes(windows)
        bits = (prefixes & 1).astype(np.uint16)
        nodes = prefixes >> 1
        count_pairs = self.counts.value.view("<u2").take(
            self.predictors.slots(windows)[..., None] ^ nodes
        )
        if leave_out:
            count_pairs -= (
                (count_pairs >> 8 * bits) & 255 <= _EXACT_COUNT_LIMIT
            ) << 8 * bits
        signs = 2 * bits.astype(np.float32) - 1
        inputs = _LOG_ODDS.take(count_pairs) * signs
        gates = self.predictors.gates(count_pairs)
        logits = np.einsum("iwb,iwb->wb", self.weights.take(gates, axis=1), inputs)

        upper_weights, lower_knots = np.modf(
            (signs * logits + _MAX_LOGIT).clip(0, _NUM_KNOTS - 1.001)
        )
        knots = nodes * _NUM_KNOTS + lower_knots.astype(np.intp)
        correction = (
            self.corrections[knots] * (1 - upper_weights)
            + self.corrections[knots + 1] * upper_weights
        )
        return _Mixture(
            inputs, gates, signs, knots, upper_weights, logits + signs * correction
        )

    def _score_chunk(self, texts: pa.Array) -> pa.Array:
        encoded_texts = _encode_texts(texts)
        languages = self.languages.choose(encoded_texts)
        windows, starts, ends = _extract_windows(
            encoded_texts, languages, self.predictors.max_order
        )
        if len(texts) > 1:
            logits, indices = self._log_odds(windows)
            nats = [
                _adaptive_cost([(logits, indices[start:end])])
                for start, end in zip(starts, ends)
            ]
        else:
            chunks = (
                windows[start : start + CHUNK_BYTES]
                for start in range(0, len(windows), CHUNK_BYTES)
            )
            nats = [_adaptive_cost(map(self._log_odds, chunks))]
        nats = self.languages.name_costs[languages] + nats
        n_bytes = (ends - starts).astype(np.int64)
        fields = {
            "n_bytes": n_bytes,
            "bits_per_byte": nats / math.log(2) / n_bytes,
            "score": -nats / math.log(10),
        }
        return pa.record_batch(fields).to_struct_array()

    def _log_odds(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the final mixer's input logits per distinct window, and each window's index into them.

        The inputs are the calibrated prediction and the predictions of the two lowest orders, which
        serve as a fallback for out-of-distribution text.
        """
        encoded = pa.array(windows).dictionary_encode()
        unique_windows = encoded.dictionary.to_numpy()
        logits = np.empty((3, len(unique_windows), 8), np.float32)
        for start in range(0, len(unique_windows), _SLICE_WINDOWS):
            chunk = slice(start, start + _SLICE_WINDOWS)
            mixture = self.mix(unique_windows[chunk])
            logits[0, chunk], logits[1:, chunk] = mixture.refined, mixture.inputs[:2]
        return logits, encoded.indices.to_numpy()


def train_context_mixing(
    docs: DataFrame,
    max_order: int = 4,
    max_table_bits: int = 24,
    passes: int = 2,
    language: Column | None = None,
) -> ContextMixingModel:
    """Train a model on all text in ``docs``. If ``docs`` is empty, every byte initially costs 8 bits.

    The mixer and the APM are trained by online gradient descent. Each pass trains on bounded shards
    of the windows in parallel, then averages the parameters across shards. The count table is
    broadcast and takes at most ``2 * 2 ** max_table_bits`` bytes. A ``max_order`` above 5 leaves
    too few bits in a window to distinguish words, and 7 leaves none for the language.

    ``language`` is each row's language label. The 15 most frequent languages get their own contexts,
    with ties broken by hash. All other languages and nulls share one set, as do all rows by default.
    """
    if not (1 <= max_order <= 7 and 16 <= max_table_bits <= 27):
        raise SettingError("max_order must be 1 to 7, and max_table_bits 16 to 27")
    indexed_docs = docs.select(
        "text", _language_index(docs, language).alias("language")
    )
    partial_counts = indexed_docs.mapInArrow(
        partial(_count_windows, max_order), "window bigint, count bigint"
    )
    window_counts = materialize(
        partial_counts.groupBy("window").agg(F.sum("count").alias("count"))
    )
    n_windows = window_counts.count()

    layout = _HashTableLayout(
        max_order, min(max_table_bits, max(16, (64 * n_windows).bit_length()))
    )
    model = ContextMixingModel(
        layout,
        _fit_language_costs(window_counts, max_order),
        docs.sparkSession.sparkContext.broadcast(_count_bits(window_counts, layout)),
        weights=np.full(
            (layout.n_inputs, layout.n_gates), 1 / layout.n_inputs, np.float32
        ),
        corrections=np.zeros(256 * _NUM_KNOTS, np.float32),
    )
    shards = window_counts.groupBy(
        pmod(xxhash64("window"), lit(n_windows // _SHARD_WINDOWS + 1))
    )
    for _ in range(passes):
        model = _average_parameters(
            model,
            shards.applyInArrow(
                _make_shard_trainer(model), "parameter bigint, value double, use double"
            ),
        )
    return model


def _bit_prefixes(windows: np.ndarray) -> np.ndarray:
    """Return the 1- to 8-bit prefixes of each window's last byte, each with a leading sentinel 1 bit."""
    return ((windows & 255) | 256).astype(np.intp)[:, None] >> np.arange(7, -1, -1)


def _cell_indices(slots: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the cell index for each bit of the last byte. A slot's cells are close together and never span pages."""
    return (2 * slots)[..., None] ^ _bit_prefixes(windows)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize each count to the one-byte index of the nearest level."""
    return np.searchsorted((_COUNT_LEVELS[:-1] + _COUNT_LEVELS[1:]) / 2, counts).astype(
        np.uint8
    )


def _language_index(docs: DataFrame, language: Column | None) -> Column:
    """Map the most frequent languages to IDs starting at 1, and all others to 0."""
    if language is None:
        return lit(0)
    language_hash = when(language.isNotNull(), xxhash64(language))
    language_counts = docs.groupBy(language_hash.alias("name")).count().dropna()
    top_hashes = [
        row.name
        for row in language_counts.orderBy(desc("count"), "name").take(_LANGUAGES - 1)
    ]
    return coalesce(
        array_position(lit(top_hashes).cast("array<bigint>"), language_hash), lit(0)
    )


def _fit_language_costs(window_counts: DataFrame, max_order: int) -> _LanguageCosts:
    """Fit costs from byte counts per language. End bytes give the priors; a language with no texts is never selected."""
    mask = int((_language_mask(max_order) | np.uint64(255)).view(np.int64))
    totals = (
        window_counts.groupBy(col("window").bitwiseAND(mask).alias("key"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    keys = totals["key"].to_numpy().view(np.uint64)
    counts = np.zeros((_LANGUAGES, 256))
    counts[keys >> _LANGUAGE_SHIFT, keys & 255] = totals["count"].to_numpy()
    doc_counts = counts[:, ord(_END)] if len(keys) else np.eye(_LANGUAGES)[0]
    prior_costs = -np.log(
        doc_counts / doc_counts.sum(),
        out=np.full(_LANGUAGES, -np.inf),
        where=doc_counts > 0,
    )
    return _LanguageCosts(
        prior_costs, np.log((counts + 0.5).sum(1, keepdims=True) / (counts + 0.5))
    )


def _encode_texts(texts: pa.Array) -> pa.Array:
    """Normalize and terminate each text, left-padding it so that its first bytes have a context."""
    normalized = pc.binary_join(to_list_array(*split_words(pc.ascii_lower(texts))), " ")
    return pc.binary_join_element_wise(_LEAD_IN, normalized, _END, "")


def _extract_windows(
    encoded_texts: pa.Array, languages: np.ndarray, max_order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows, with the target byte in the lowest bits, and each text's start and end offsets."""
    data, offsets = to_raw_bytes(encoded_texts)
    sliding_view = np.ndarray(len(data) - len(_LEAD_IN), ">u8", data, strides=(1,))
    prefix_lengths = _word_prefix_lengths(data)
    language_ids = np.repeat(languages.astype(np.uint8), np.diff(offsets))[
        : len(sliding_view)
    ]
    prefix_masks = np.array(
        [*(256 ** (length + 1) - 256 for length in range(_WORD_BYTES + 1)), 0],
        np.uint64,
    )
    windows = np.empty(len(sliding_view), np.uint64)
    spare_mask = _spare_bits_mask(max_order)
    for start in range(0, len(windows), _SLICE_BYTES):
        chunk = slice(start, start + _SLICE_BYTES)
        raw_windows = sliding_view[chunk].astype(np.uint64)
        word_hash = (
            raw_windows & prefix_masks.take(prefix_lengths[chunk])
            | prefix_lengths[chunk]
        ) * GOLDEN_RATIO_64 >> (64 - _LANGUAGE_SHIFT)
        windows[chunk] = (
            word_hash | language_ids[chunk] << _LANGUAGE_SHIFT
        ) & spare_mask | raw_windows & ~spare_mask
    return windows, offsets[:-1], offsets[1:] - len(_LEAD_IN)


def _spare_bits_mask(max_order: int) -> np.uint64:
    """Return the mask of the window bits available for the language ID and word hash."""
    return ~np.uint64(256 ** (max_order + 1) - 1)


def _language_mask(max_order: int) -> np.uint64:
    return _spare_bits_mask(max_order) >> _LANGUAGE_SHIFT << _LANGUAGE_SHIFT


def _word_prefix_lengths(data: np.ndarray) -> np.ndarray:
    """Return the word prefix length before each byte, skipping the initial padding and capped at ``_WORD_BYTES + 1``."""
    is_word_byte = (data != ord(" ")) & (data != ord(_LEAD_IN[0]))
    lengths = np.zeros(len(data), np.uint8)
    in_word = np.ones(len(data), bool)
    for lag in range(1, _WORD_BYTES + 2):
        in_word[lag:] &= is_word_byte[:-lag]
        lengths += in_word
    return lengths[len(_LEAD_IN) :]


def _count_windows(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        remaining_languages = batch["language"].to_numpy()
        for texts in chunk_texts(batch["text"]):
            languages, remaining_languages = np.split(remaining_languages, [len(texts)])
            windows, counts = np.unique(
                _extract_windows(_encode_texts(texts), languages, max_order)[0],
                return_counts=True,
            )
            not_padding = (windows & 255) != ord(_LEAD_IN[0])
            partial_counts.append(
                pa.table(
                    {
                        "window": windows[not_padding].view(np.int64),
                        "count": counts[not_padding],
                    }
                )
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("window", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.select(["window", "count_sum"]).rename_columns(
            ["window", "count"]
        ).to_batches()


def _count_bits(window_counts: DataFrame, layout: _HashTableLayout) -> np.ndarray:
    """Build the hash table of bit counts. Each page is summed incrementally and quantized only at the end."""
    n_pages = 1 << (layout.table_bits - _PAGE_BITS)
    cells_per_page = 2 << _PAGE_BITS

    def partition_by_page(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch["window"].to_numpy()
            # Each event packs a context's slot and the byte that followed it.
            events = layout.slots(windows.view(np.uint64)) << 8 | (windows & 255)
            events, inverse_indices = np.unique(events.ravel(), return_inverse=True)
            counts = np.bincount(
                inverse_indices, np.tile(batch["count"].to_numpy(), layout.n_inputs)
            )
            pages, events = np.divmod(events, 256 << _PAGE_BITS)
            offsets = np.searchsorted(pages, np.arange(n_pages + 1))
            list_columns = {
                "events": to_list_array(events.astype(np.int32), offsets),
                "counts": to_list_array(counts, offsets),
            }
            yield pa.record_batch({"page": np.arange(n_pages), **list_columns})

    def aggregate_page(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        page_counts = np.zeros(cells_per_page)
        for batch in batches:
            events, counts = (
                batch[name].flatten().to_numpy() for name in ("events", "counts")
            )
            page_counts += np.bincount(
                _cell_indices(events >> 8, events).ravel(),
                counts.repeat(8),
                cells_per_page,
            )
        yield pa.record_batch(
            {
                "page": [key[0].as_py()],
                "cells": [_quantize_counts(page_counts).tobytes()],
            }
        )

    page_events = window_counts.mapInArrow(
        partition_by_page, "page bigint, events array<int>, counts array<double>"
    )
    table = np.zeros((n_pages, cells_per_page), np.uint8)
    for page, cells in (
        page_events.groupBy("page")
        .applyInArrow(aggregate_page, "page bigint, cells binary")
        .collect()
    ):
        table[page] = np.frombuffer(cells, np.uint8)
    return table.ravel()


def _make_shard_trainer(start: ContextMixingModel):
    """Build a function that runs AdaGrad on one shard and returns the updated parameters with their usage counts."""

    def train_shard(shard: pa.Table) -> pa.Table:
        windows = shard["window"].to_numpy().view(np.uint64)
        counts = shard["count"].to_numpy()
        parameters = _flatten_parameters(start)
        model = _with_parameters(start, parameters)
        learning_rates = np.repeat(
            [_MIXER_RATE, _MAP_RATE], [model.weights.size, model.corrections.size]
        )
        weight_offsets = (
            np.arange(len(model.weights))[:, None, None] * model.weights.shape[1]
        )
        squared_gradient_sums = np.ones(len(parameters))
        usage_counts = np.zeros(len(parameters))
        shuffled_indices = np.argsort(hash_uint64(windows))
        for minibatch in np.array_split(
            shuffled_indices, len(shuffled_indices) // _STEP_WINDOWS + 1
        ):
            # Use leave-one-out counts so that the mixer's training inputs resemble unseen text.
            mixture = model.mix(windows[minibatch], leave_out=True)
            knots = model.weights.size + mixture.knots
            upper_derivatives = mixture.signs * mixture.upper_shares
            parameter_indices = np.concatenate(
                (weight_offsets + mixture.gates, [knots, knots + 1])
            ).ravel()
            derivatives = np.concatenate(
                (mixture.inputs, [mixture.signs - upper_derivatives, upper_derivatives])
            )
            errors = counts[minibatch, None] * sigmoid(-mixture.refined)
            gradient = np.bincount(
                parameter_indices, (errors * derivatives).ravel(), len(parameters)
            )
            usage_counts += np.bincount(parameter_indices, minlength=len(parameters))
            squared_gradient_sums += gradient**2
            parameters += learning_rates * gradient / np.sqrt(squared_gradient_sums)
        used_indices = np.flatnonzero(usage_counts)
        return pa.table(
            {
                "parameter": used_indices,
                "value": parameters[used_indices].astype(float),
                "use": usage_counts[used_indices],
            }
        )

    return train_shard


def _flatten_parameters(model: ContextMixingModel) -> np.ndarray:
    return np.concatenate((model.weights.ravel(), model.corrections))


def _with_parameters(
    model: ContextMixingModel, parameters: np.ndarray
) -> ContextMixingModel:
    """Return a model whose weights and corrections are views of ``parameters``."""
    weights, corrections = np.split(parameters, [model.weights.size])
    return replace(
        model, weights=weights.reshape(model.weights.shape), corrections=corrections
    )


def _average_parameters(
    model: ContextMixingModel, shard_parameters: DataFrame
) -> ContextMixingModel:
    weighted_mean = F.sum(col("value") * col("use")) / F.sum("use")
    means = (
        shard_parameters.groupBy("parameter")
        .agg(weighted_mean.alias("value"))
        .toArrow()
    )
    parameters = _flatten_parameters(model)
    parameters[means["parameter"].to_numpy()] = means["value"].to_numpy()
    return _with_parameters(model, parameters)


def _adaptive_cost(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> float:
    """Return one text's negative log-likelihood in nats, updating the final mixer after each block."""
    weights = np.array([1, 0, 0], np.float32)
    nats = 0.0
    for logits, indices in parts:
        inverse_probs = np.empty(8 * len(indices), np.float32)
        for start in range(0, len(indices), _BLOCK_BYTES):
            inputs = logits.take(indices[start : start + _BLOCK_BYTES], axis=1).reshape(
                len(weights), -1
            )
            odds_against = np.exp(
                np.minimum(np.dot(-weights, inputs), _MAX_NATS[: inputs.shape[1]])
            )
            block_inverse_probs = np.add(
                odds_against,
                1,
                out=inverse_probs[8 * start : 8 * (start + _BLOCK_BYTES)],
            )
            weights += _ADAPTATION_RATE * inputs.dot(odds_against / block_inverse_probs)
        nats += float(np.log(inverse_probs.reshape(8, -1).prod(0, float)).sum())
    return nats
