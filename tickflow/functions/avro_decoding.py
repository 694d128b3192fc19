"""Vectorized decoding of a column of raw Avro datums.

Spark's ``from_avro`` needs an extra package, and it accepts trailing bytes and invalid UTF-8, so
it cannot distinguish Avro from the JSON and corrupt payloads on the same topic.

Each step reads one field from every payload in a chunk with NumPy. A malformed payload is flagged
by moving its read position past its end, where it stays for the rest of the scan.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import StructField, StructType

from tickflow.functions.columns import ColumnOrName
from tickflow.schemas.avro_schema import (
    AvroSchema,
    kind,
    to_spark_type,
    get_non_null_type,
)

# Decoding uses about ten times a chunk's size in memory. Even an empty payload needs offsets, hence the row overhead.
_CHUNK_BYTES = 4 * 1024**2
_ROW_OVERHEAD_BYTES = 16
_FIXED_WIDTH_DTYPES = {
    "double": np.dtype("<f8"),
    "float": np.dtype("<f4"),
    "boolean": np.dtype("u1"),
}
# With fewer arrays than this left to scan, a Python loop finds their items faster than NumPy.
_VECTORIZE_THRESHOLD = 64

# The end offsets of the scanned values, and a function that builds the values on demand.
ScanResult = tuple[np.ndarray, Callable[[], pa.Array]]
# Takes one payload and the start offset of a value in it; returns that value's end offset.
Skipper = Callable[[memoryview, int], int]


def decode_avro(payload: ColumnOrName, schema: dict) -> Column:
    """Decode payloads into structs; null where the bytes are not exactly one datum of ``schema``."""

    @arrow_udf(to_spark_type(schema))
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _rechunk_batches(batches):
            yield _PayloadBuffer(chunk).decode(schema)

    # The UDF is deterministic. Marking it nondeterministic only stops the optimizer from
    # evaluating it again for a filter on its result.
    return decode.asNondeterministic()(payload)


def decode_avro_by_version(
    payload: ColumnOrName, version: ColumnOrName, schemas: Mapping[int, dict]
) -> Column:
    """Decode each payload with the schema for its version, into a struct with one field per version.

    The field for the payload's version holds the :func:`decode_avro` result, and the others are null.
    All versions share one Python worker per task; separate ``decode_avro`` calls would start one per version.
    """
    result_type = StructType(
        [
            StructField(str(version_id), to_spark_type(schema))
            for version_id, schema in schemas.items()
        ]
    )

    @arrow_udf(result_type)
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _rechunk_batches(batches):
            payloads, versions = chunk.flatten()
            decoded = (
                _PayloadBuffer(
                    pc.if_else(pc.equal(versions, version_id), payloads, b"")
                ).decode(schema)
                for version_id, schema in schemas.items()
            )
            yield pa.StructArray.from_arrays(list(decoded), result_type.names)

    # As in decode_avro, marked nondeterministic only to avoid repeated evaluation.
    return decode.asNondeterministic()(struct(payload, version))


def _rechunk_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Merge small batches and split large ones, preserving order. Only a single-row chunk can exceed the size limit."""
    buffered, buffered_bytes = [], 0
    for batch in chain.from_iterable(map(_split_batch, batches)):
        if buffered and buffered_bytes + _estimate_bytes(batch) > _CHUNK_BYTES:
            yield pa.concat_arrays(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(batch)
        buffered_bytes += _estimate_bytes(batch)
    if buffered:
        yield pa.concat_arrays(buffered)


def _split_batch(rows: pa.Array) -> list[pa.Array]:
    if len(rows) <= 1 or _estimate_bytes(rows) <= _CHUNK_BYTES:
        return [rows]
    half = len(rows) // 2
    return _split_batch(rows[:half]) + _split_batch(rows[half:])


def _estimate_bytes(rows: pa.Array) -> int:
    return rows.nbytes + _ROW_OVERHEAD_BYTES * len(rows)


class _PayloadBuffer:
    """A contiguous buffer of payloads. In its methods, ``at`` holds read offsets and ``limit`` payload end offsets."""

    def __init__(self, payloads: pa.Array) -> None:
        _, offsets, data = payloads.cast(pa.large_binary()).fill_null(b"").buffers()
        self.bounds = np.frombuffer(offsets, np.int64, len(payloads) + 1)
        self.raw = data.to_pybytes() + bytes(8)
        self.bytes = np.frombuffer(self.raw, np.uint8)
        self.damaged_at: list[int] = []

    def decode(self, schema: dict) -> pa.Array:
        starts, limit = self.bounds[:-1], self.bounds[1:]
        ends, build = self._scan(schema, starts, limit)
        values, is_corrupt = build(), ends != limit
        is_corrupt[np.searchsorted(starts, self.damaged_at, side="right") - 1] = True
        return pa.StructArray.from_arrays(
            values.flatten(), fields=list(values.type), mask=pa.array(is_corrupt)
        )

    def _scan(
        self, schema: AvroSchema, at: np.ndarray, limit: np.ndarray
    ) -> ScanResult:
        match kind(schema):
            case "record":
                builders = {}
                for field in schema["fields"]:
                    at, builders[field["name"]] = self._scan(field["type"], at, limit)
                return at, lambda: pa.StructArray.from_arrays(
                    [b() for b in builders.values()], list(builders)
                )
            case "array":
                return self._scan_arrays(schema["items"], at.copy(), limit)
            case "union":
                branches, ends = self._integers(at, limit)
                non_null = branches == schema.index(get_non_null_type(schema))
                ends[non_null], build = self._scan(
                    get_non_null_type(schema), ends[non_null], limit[non_null]
                )
                ends = np.where(branches >> 1 == 0, ends, limit + 1)
                return ends, lambda: build().take(
                    pa.array(np.cumsum(non_null) - 1, mask=~non_null)
                )
            case "string":
                lengths, starts = self._integers(at, limit)
                in_bounds = (lengths >= 0) & (lengths <= limit - starts)
                return np.where(
                    in_bounds, starts + lengths, limit + 1
                ), lambda: self._strings(starts, lengths * in_bounds)
            case "long":
                numbers, ends = self._integers(at, limit)
                return ends, lambda: pa.array(numbers)
            case "int":
                numbers, ends = self._integers(at, limit)
                as_int32 = numbers.astype(np.int32)
                return np.where(as_int32 == numbers, ends, limit + 1), lambda: pa.array(
                    as_int32
                )
            case "boolean":
                flags = self.bytes.take(at, mode="clip")
                return np.where(flags <= 1, at + 1, limit + 1), lambda: pa.array(
                    flags == 1
                )
            case type_name:
                dtype = _FIXED_WIDTH_DTYPES[type_name]
                unaligned_view = np.ndarray(
                    len(self.raw) - 7, dtype, self.raw, strides=1
                )
                return at + dtype.itemsize, lambda: pa.array(
                    unaligned_view[np.minimum(at, limit)]
                )

    def _scan_arrays(
        self, item_schema: AvroSchema, at: np.ndarray, limit: np.ndarray
    ) -> ScanResult:
        """Find each item's start offset, block by block, so that all items can be decoded in one pass."""
        pending = np.arange(len(at))
        remaining = np.zeros_like(at)
        parent_chunks, starts = [pending[:0]], [at[:0]]
        while len(pending):
            needs_header = pending[remaining[pending] == 0]
            remaining[needs_header], at[needs_header] = self._block_counts(
                at[needs_header], limit[needs_header]
            )
            pending = pending[
                (remaining[pending] != 0) & (at[pending] < limit[pending])
            ]
            if len(pending) >= _VECTORIZE_THRESHOLD:
                parent_chunks.append(pending)
                starts.append(at[pending])
                at[pending], _ = self._scan(item_schema, starts[-1], limit[pending])
                remaining[pending] -= 1
                continue
            skip = _build_skipper(item_schema)
            for i in pending.tolist():
                *item_offsets, at[i] = _scan_item_offsets(
                    skip, memoryview(self.raw)[: limit[i]], int(at[i]), remaining[i]
                )
                parent_chunks.append([i] * len(item_offsets))
                starts.append(item_offsets)
                remaining[i] = 0

        def build() -> pa.Array:
            parent_indices = np.concatenate(parent_chunks)
            order = np.argsort(parent_indices, kind="stable")
            item_starts = np.concatenate(starts)[order]
            item_limit = limit[parent_indices[order]]
            ends, build_items = self._scan(item_schema, item_starts, item_limit)
            self.damaged_at += item_starts[ends > item_limit].tolist()
            offsets = np.searchsorted(parent_indices[order], np.arange(len(at) + 1))
            return pa.ListArray.from_arrays(offsets, build_items())

        return np.where(remaining == 0, at, limit + 1), build

    def _block_counts(
        self, at: np.ndarray, limit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts, ends = self._integers(at, limit)
        if (has_size := counts < 0).any():
            _block_bytes, ends[has_size] = self._integers(
                ends[has_size], limit[has_size]
            )
        return np.abs(np.maximum(counts, -limit)), ends

    def _integers(
        self, at: np.ndarray, limit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode zigzag varints and return their values and end offsets."""
        byte = self.bytes.take(at, mode="clip")
        zigzag = (byte & 0x7F).astype(np.uint64)
        ends = at + 1
        pending, shift = np.flatnonzero(byte > 0x7F), 7
        while len(pending) and shift < 64:
            byte = self.bytes.take(ends[pending], mode="clip")
            zigzag[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            ends[pending] += 1
            pending = pending[byte > (0x7F if shift < 63 else 1)]
            shift = shift + 7
        ends[pending] = limit[pending] + 1
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(
            zigzag.view(np.int64) & 1
        ), ends

    def _strings(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = self.bytes[
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ]
        texts = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, (offsets, data))]
        )
        non_ascii_indices = np.unique(
            np.searchsorted(offsets, np.flatnonzero(data > 0x7F), side="right") - 1
        )
        non_ascii_texts = texts.take(non_ascii_indices).unique().to_pylist()
        invalid = [
            text
            for text in non_ascii_texts
            if text.decode(errors="ignore").encode() != text
        ]
        if invalid:
            is_invalid = pc.is_in(texts, pa.array(invalid, texts.type))
            self.damaged_at += starts[
                is_invalid.to_numpy(zero_copy_only=False)
            ].tolist()
            texts = pc.if_else(is_invalid, b"", texts)
        return texts.cast(pa.string())


def _scan_item_offsets(
    skip: Skipper, data: memoryview, at: int, count: int
) -> list[int]:
    """Return the start offsets of ``count`` items, then their end offset, which exceeds ``len(data)`` on overrun."""
    starts = []
    try:
        while len(starts) < count and at < len(data):
            starts.append(at)
            at = skip(data, at)
    except IndexError:
        return [*starts, len(data) + 1]
    return [*starts, at if len(starts) == count else len(data) + 1]


def _build_skipper(schema: AvroSchema) -> Skipper:
    """Build a function that returns the end offset of a well-formed value. Validation happens later."""
    match kind(schema):
        case "record":
            return partial(
                _skip_fields,
                [_build_skipper(field["type"]) for field in schema["fields"]],
            )
        case "array":
            return partial(_skip_array, _build_skipper(schema["items"]))
        case "union":
            return partial(_skip_union, [_build_skipper(branch) for branch in schema])
        case "string":
            return lambda data, at: sum(_read_varint_magnitude(data, at))
        case "long" | "int":
            return lambda data, at: _read_varint_magnitude(data, at)[1]
        case type_name:
            width = (
                0 if type_name == "null" else _FIXED_WIDTH_DTYPES[type_name].itemsize
            )
            return lambda data, at: at + width


def _skip_fields(fields: list[Skipper], data: memoryview, at: int) -> int:
    for skip in fields:
        at = skip(data, at)
    return at


def _skip_union(branches: list[Skipper], data: memoryview, at: int) -> int:
    branch, at = _read_varint_magnitude(data, at)
    return branches[branch](data, at)


def _skip_array(skip_item: Skipper, data: memoryview, at: int) -> int:
    while True:
        has_size = data[at] & 1
        count, at = _read_varint_magnitude(data, at)
        if count == 0:
            return at
        at = _scan_item_offsets(
            skip_item,
            data,
            _read_varint_magnitude(data, at)[1] if has_size else at,
            count,
        )[-1]


def _read_varint_magnitude(data: memoryview, at: int) -> tuple[int, int]:
    """Read one zigzag varint and return its absolute value and end offset."""
    zigzag = shift = 0
    while data[at] > 0x7F and shift < 64:
        zigzag = zigzag | (data[at] & 0x7F) << shift
        shift = shift + 7
        at = at + 1
    return ((zigzag | data[at] << shift) + 1) >> 1, at + 1
