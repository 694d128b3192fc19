"""Stateful rules, where each row's outcome depends on the preceding outcomes.

Window functions cannot express these rules, so they are evaluated over each key's slices in three
steps: reduce each slice to a digest, scan the digests to propagate state from slice to slice, then
evaluate each slice from its initial state. Only the scan is sequential. When a key's digests are
large, the scan is split into bounded passes (legs) so that no single task processes most of them.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, size
from pyspark.sql.types import ArrayType, StructField, StructType

from tickflow.operators.ordered import SLICE, Slices, slice_rows
from tickflow.workspace import materialize

# Number of digest values that one leg processes per key, measured in full slices.
_SLICES_PER_GROUP = 64
# Sentinel slice ids for the rows that hold a key's state at the start and end of a leg.
_LEG_START, _LEG_END = -1, 2**31 - 1


class SequentialRule(Protocol):
    """A stateful rule over one numeric value per row. States, digests and outcomes share its type.

    Each key starts with an empty state.
    """

    def digest(self, values: np.ndarray) -> np.ndarray:
        """Reduce a slice to the values :meth:`advance` needs, regardless of the initial state."""

    def advance(self, state: np.ndarray, digest: np.ndarray) -> np.ndarray:
        """Return the state after a slice, given the state before it."""

    def decide(self, state: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the outcome of each row in a slice, given its initial ``state``."""


def with_outcome(
    df: DataFrame, slices: Slices, key: str, value: Column, rule: SequentialRule
) -> DataFrame:
    """Add an ``outcome`` column by applying ``rule`` to each key's non-null ``value`` in ``slices`` order."""
    sliced_df = slices.label(df.withColumn("rule_input", value))
    value_type = sliced_df.schema["rule_input"].dataType
    with_state = sliced_df.withColumn("state", array().cast(ArrayType(value_type)))
    if slices.cuts:
        # Add one row per slice holding its initial state. Its sort columns are null, so it sorts first.
        with_state = with_state.unionByName(
            _compute_initial_states(sliced_df, slices, key, rule),
            allowMissingColumns=True,
        )
    columns = df.columns

    def evaluate_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, start_offsets in _rebatch_by_slice(batches, key):
            is_data_row = table["rule_input"].is_valid()
            values = table["rule_input"].drop_null().to_numpy()
            value_offsets = np.concatenate([[0], np.cumsum(is_data_row.to_numpy())])[
                start_offsets
            ]
            outcomes = [
                rule.decide(np.array(state, values.dtype), chunk)
                for state, chunk in zip(
                    table["state"].take(start_offsets).to_pylist(),
                    np.split(values, value_offsets[1:]),
                )
            ]
            data_rows = table.select(columns).filter(is_data_row)
            yield from data_rows.append_column(
                "outcome", [np.concatenate(outcomes)]
            ).to_batches()

    schema = StructType([*df.schema, StructField("outcome", value_type)]).toNullable()
    return _repartition_and_sort(with_state, slices, key).mapInArrow(
        evaluate_slices, schema
    )


def _compute_initial_states(
    sliced_df: DataFrame, slices: Slices, key: str, rule: SequentialRule
) -> DataFrame:
    """Return the rule's initial ``state`` for each key and slice."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, start_offsets in _rebatch_by_slice(batches, key):
            digests = [
                rule.digest(chunk)
                for chunk in np.split(table["rule_input"].to_numpy(), start_offsets[1:])
            ]
            yield from table.select([key, SLICE]).take(start_offsets).append_column(
                "state", [digests]
            ).to_batches()

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, state = object(), None
        for batch in batches:
            states = []
            digests = batch["state"].to_numpy(zero_copy_only=False)
            for row_key, slice_id, digest in zip(
                batch[key].to_pylist(), batch[SLICE].to_pylist(), digests
            ):
                if row_key != current_key:
                    current_key, state = row_key, digest[:0]
                states.append(state)
                state = (
                    digest
                    if slice_id in (_LEG_START, _LEG_END)
                    else rule.advance(state, digest)
                )
            yield batch.set_column(2, "state", pa.array(states, batch["state"].type))

    state_type = ArrayType(sliced_df.schema["rule_input"].dataType)
    schema = StructType(
        [*sliced_df.select(key, SLICE).schema, StructField("state", state_type)]
    ).toNullable()
    digests = _repartition_and_sort(sliced_df, slices, key).mapInArrow(
        compute_digests, schema
    )

    def run_leg(df: DataFrame) -> DataFrame:
        return (
            df.repartition(key)
            .sortWithinPartitions(key, SLICE)
            .mapInArrow(propagate_states, schema)
        )

    n_slices = len(slices.cuts) + 1
    return (
        run_leg(digests)
        if n_slices <= _SLICES_PER_GROUP
        else _relay(materialize(digests), key, n_slices, run_leg)
    )


def _relay(
    digests: DataFrame,
    key: str,
    n_slices: int,
    run_leg: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Propagate state in as many legs as the largest key requires, passing only state between legs."""
    digest_sizes = materialize(
        digests.groupBy(key).agg(F.sum(size("state")).alias("numbers"))
    )
    max_size = digest_sizes.agg(F.max("numbers")).first()[0] or 1
    slices_per_leg = math.ceil(
        n_slices
        / math.ceil(max_size / (_SLICES_PER_GROUP * slice_rows(digests.sparkSession)))
    )
    end_markers = digest_sizes.select(
        key, lit(_LEG_END), array().cast(digests.schema["state"].dataType)
    )
    carried_states = digests.limit(0)
    initial_states = []
    for first_slice in range(0, n_slices, slices_per_leg):
        in_leg = col(SLICE).between(first_slice, first_slice + slices_per_leg - 1)
        states = materialize(
            run_leg(digests.filter(in_leg).union(carried_states).union(end_markers))
        )
        carried_states = states.filter(col(SLICE) == _LEG_END).withColumn(
            SLICE, lit(_LEG_START)
        )
        initial_states.append(states.filter(in_leg))
    return reduce(DataFrame.union, initial_states)


def _repartition_and_sort(df: DataFrame, slices: Slices, key: str) -> DataFrame:
    return df.repartition(SLICE, key).sortWithinPartitions(SLICE, key, *slices.order)


def _rebatch_by_slice(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into tables of complete (key, slice) groups, with each group's start offset."""
    pending = []
    for batch in batches:
        last_start = _slice_start_offsets(batch, key)[-1]
        if last_start or (
            pending
            and _first_slice_key(pending[-1], key) != _first_slice_key(batch, key)
        ):
            table = pa.Table.from_batches(
                [*pending, batch.slice(0, last_start)]
            ).combine_chunks()
            yield table, _slice_start_offsets(table.to_batches()[0], key)
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        table = pa.Table.from_batches(pending).combine_chunks()
        yield table, _slice_start_offsets(table.to_batches()[0], key)


def _first_slice_key(batch: pa.RecordBatch, key: str) -> tuple:
    return batch[key][0].as_py(), batch[SLICE][0].as_py()


def _slice_start_offsets(batch: pa.RecordBatch, key: str) -> np.ndarray:
    end_offsets = np.union1d(
        *(pc.run_end_encode(batch[name]).run_ends for name in (key, SLICE))
    )
    return np.concatenate([[0], end_offsets[:-1]])
