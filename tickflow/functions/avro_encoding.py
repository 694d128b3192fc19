"""Vectorized encoding of a struct column as raw Avro datums, using Arrow."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, conv, lit, shiftright, substring, when
from pyspark.sql.types import BinaryType

from tickflow.functions.columns import ColumnOrName
from tickflow.schemas.avro_schema import AvroSchema, kind, get_non_null_type


def encode_avro(message: ColumnOrName, schema: AvroSchema) -> Column:
    """Encode structs with ``schema``; null where a struct has a null that the schema does not allow.

    Equal messages produce identical bytes: each array is written as one block and NaN is canonicalized.
    """

    @arrow_udf(BinaryType())
    def encode(messages: pa.Array) -> pa.Array:
        return _encode(messages, schema)

    # The UDF is deterministic. Marking it nondeterministic only stops the optimizer from
    # evaluating it again for a filter on its result.
    return encode.asNondeterministic()(message)


def leading_array_length(payload: ColumnOrName) -> Column:
    """Return the length of the leading array in an :func:`encode_avro` payload without decoding the rest."""
    zigzag = lit(0).cast("bigint")
    for position in (5, 4, 3, 2, 1):
        byte = conv(F.hex(substring(payload, position, 1)), 16, 10).try_cast("int")
        zigzag = when(byte < 0x80, byte).otherwise(byte - 0x80 + zigzag * 0x80)
    return shiftright(zigzag, 1).cast("int")


def _encode(values: pa.Array, schema: AvroSchema) -> pa.Array:
    """Encode each value as bytes. A null in a non-nullable position makes the whole datum null."""
    match kind(schema):
        case "record":
            fields = schema["fields"]
            return _concat(
                *(
                    _encode(pc.struct_field(values, f["name"]), f["type"])
                    for f in fields
                )
            )
        case "array":
            return _encode_arrays(values, schema["items"])
        case "union":
            branch = schema.index(get_non_null_type(schema))
            encoded = _concat(bytes([2 * branch]), _encode(values, schema[branch]))
            return pc.if_else(values.is_valid(), encoded, bytes([2 * (1 - branch)]))
        case "string":
            return _concat(
                _encode_integers(pc.binary_length(values)), values.cast(pa.binary())
            )
        case "long" | "int":
            return _encode_integers(values)
        case "double" | "float":
            canonical = pc.if_else(
                pc.is_nan(values), pa.scalar(np.nan, values.type), values
            )
            return canonical.view(pa.binary(values.type.byte_width)).cast(pa.binary())
        case _:
            return pc.if_else(values, b"\x01", b"\x00")


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _encode_arrays(arrays: pa.Array, item_schema: AvroSchema) -> pa.Array:
    counts = pc.list_value_length(arrays)
    encoded = pa.ListArray.from_arrays(
        _lengths_to_offsets(counts.fill_null(0).to_numpy()),
        _encode(arrays.flatten(), item_schema),
    )
    block = _concat(_encode_integers(counts), pc.binary_join(encoded, b""), b"\x00")
    return pc.if_else(pc.equal(counts, 0), b"\x00", block)


def _encode_integers(values: pa.Array) -> pa.Array:
    """Encode integers as zigzag varints."""
    signed = values.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bits = max(int(zigzag.max(initial=0)).bit_length(), 1)
    shifted = zigzag[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    varint_bytes = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)
    used = shifted > 0
    used[:, 0] = True
    buffers = [
        None,
        pa.py_buffer(_lengths_to_offsets(used.sum(axis=1))),
        pa.py_buffer(varint_bytes[used]),
    ]
    encoded = pa.Array.from_buffers(pa.binary(), len(values), buffers)
    return pc.if_else(values.is_valid(), encoded, None)
