"""Working on many texts at once inside a task, with Arrow and NumPy."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import DataType

# Texts are handled in chunks of about this size, which bounds the memory of a task.
CHUNK_BYTES = 4 * 1024**2
# 2^64 divided by the golden ratio, the usual multiplier for hashing integers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function``, which gives one value per text, to the ``text`` column chunk by chunk."""

    @arrow_udf(result_type)
    def per_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(chunk) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    # The result is repeatable. The mark only keeps the optimizer from computing it a second time
    # for a filter on it.
    return per_text.asNondeterministic()(col("text").cast("string"))


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut texts into runs of at most ``chunk_bytes``, or of one longer text. Null becomes empty."""
    texts = texts.cast(pa.string()).fill_null("")
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        after = max(
            first + 1, np.searchsorted(starts, starts[first] + chunk_bytes, "right") - 1
        )
        yield texts.slice(first, after - first)
        first = after


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return for every element the number of the run that it is in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Add up whole numbers or flags within each run."""
    return np.diff(sizes_to_offsets(values)[bounds])


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Make one list of each run."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts and their bounds, without copying the bytes."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_raw_bytes(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Undo :func:`raw_bytes`."""
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


def hash_uint64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers, one to one."""
    keys = keys * GOLDEN_RATIO_64
    return (keys ^ (keys >> np.uint64(32))) * GOLDEN_RATIO_64


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the runs between ASCII white space, and the bounds of each text's runs."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts as numbers: text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Take the runs between ASCII white space as they are."""
        words, bounds = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Also split at ASCII punctuation, and keep only the lower-cased letters and digits."""
        data, bounds = to_raw_bytes(pc.ascii_lower(texts))
        rough = cls.verbatim(
            from_raw_bytes(data.tobytes().translate(_PUNCTUATION_TO_SPACE), bounds)
        )
        spelled = pc.utf8_lower(rough.vocabulary)
        marked = pc.invert(pc.utf8_is_alnum(spelled))
        bare = pc.replace_substring_regex(spelled.filter(marked), r"[^\pL\pM\pN]+", "")
        encoded = pc.replace_with_mask(
            spelled, marked, pc.if_else(pc.equal(bare, ""), None, bare)
        ).dictionary_encode()
        ids = encoded.indices.fill_null(-1).to_numpy()[rough.ids]
        return cls(
            encoded.dictionary, ids[ids >= 0], sizes_to_offsets(ids >= 0)[rough.bounds]
        )

    def positions_in(self, known: pa.Array) -> np.ndarray:
        """Return where each word of the vocabulary stands among the distinct ``known`` words, or -1."""
        found = pc.index_in(known, value_set=self.vocabulary).fill_null(-1).to_numpy()
        positions = np.full(len(self.vocabulary), -1)
        positions[found[found >= 0]] = np.flatnonzero(found >= 0)
        return positions
