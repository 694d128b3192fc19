"""Token counting using a public tokenizer's vocabulary file."""

import base64
import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from tickflow.llm.text import (
    sizes_to_offsets,
    chunk_texts,
    from_raw_bytes,
    to_raw_bytes,
    sum_segments,
)
from tickflow.settings import require_settings, require_choice

# Pre-tokenization regex, applied before the BPE merges of a ``.tiktoken`` file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all characters that the pattern may match as whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_MAX_RUN_LENGTH = 100_000
_CHUNK_BYTES = 16 * 1024**2

TokenCounter = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: ``.tiktoken`` ranks, a ``tokenizers`` ``.json`` or a SentencePiece ``.model``.

    The content is serialized with the query plan, so the file only needs to exist on the driver.
    """

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load a vocabulary file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        require_settings(TOKENIZER_DIR=folder)
        require_choice(
            "the kind of vocabulary",
            Path(file_name).suffix,
            (".tiktoken", ".json", ".model"),
        )
        return cls(file_name, Path(folder, file_name).read_bytes())

    @property
    def version(self) -> str:
        """The file name plus a content hash, so counts from different versions of a file are never mixed."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:8]}"

    def counter(self) -> TokenCounter:
        """Build a function that counts the tokens in each text. Special tokens are treated as ordinary text."""
        if self.file_name.endswith(".tiktoken"):
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, self.content.splitlines())
            }
            token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            token_bytes[list(ranks.values())] = list(map(len, ranks))
            encoding = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            return partial(_count_by_word, encoding, token_bytes)
        if self.file_name.endswith(".json"):
            tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return partial(
                _count_by_text, partial(tokenizer.encode, add_special_tokens=False)
            )
        return partial(
            _count_by_text,
            sentencepiece.SentencePieceProcessor(model_proto=self.content).encode,
        )


def count_tokens(vocabularies: Sequence[Vocabulary]) -> Column:
    """Return an array of token counts for the ``text`` column, one per vocabulary. A null text counts as 0.

    Counts are exact, except that ``.tiktoken`` vocabularies encode runs of over 100,000 characters
    without a word break in slices of that length, because their pre-tokenizer fails on longer runs.
    """

    @arrow_udf("array<bigint>")
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counters = []
        for batch in batches:
            counters = counters or [vocabulary.counter() for vocabulary in vocabularies]
            chunk_counts = [
                np.column_stack([counter(texts) for counter in counters])
                for texts in chunk_texts(batch, _CHUNK_BYTES)
            ]
            yield pa.array(np.concatenate(chunk_counts).tolist(), pa.list_(pa.int64()))

    # The UDF is deterministic. Marking it nondeterministic only stops the optimizer from evaluating it twice.
    return count_batch_tokens.asNondeterministic()(col("text").cast("string"))


def _count_by_text(encode: Callable[[str], Sequence], texts: pa.Array) -> np.ndarray:
    return np.array([len(encode(text)) for text in texts.to_pylist()], np.int64)


def _count_by_word(
    encoding: tiktoken.Encoding, token_bytes: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Count tokens by encoding each distinct word once. A word's leading space always starts a new token."""
    data, text_offsets = to_raw_bytes(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = True
    # A text's trailing space does not start a word.
    is_word_start[text_offsets[text_offsets > 0] - 1] = False
    is_word_start[text_offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    words = from_raw_bytes(data, word_starts).dictionary_encode()
    distinct_words = words.dictionary
    word_ids = words.indices.to_numpy()
    offsets = np.searchsorted(word_starts, text_offsets)

    # Words with a leading space can be encoded in one call, in any order. A text's first word is encoded separately.
    encode_separately = pc.binary_length(distinct_words).to_numpy() > _MAX_RUN_LENGTH
    encode_separately[word_ids[offsets[offsets < len(word_ids)]]] = True
    counts = np.zeros(len(distinct_words), np.int64)
    counts[encode_separately] = [
        sum(
            len(encoding.encode_ordinary(word[start : start + _MAX_RUN_LENGTH]))
            for start in range(0, len(word), _MAX_RUN_LENGTH)
        )
        for word in distinct_words.filter(encode_separately).to_pylist()
    ]
    word_bytes, word_offsets = to_raw_bytes(distinct_words.filter(~encode_separately))
    tokens = np.array(encoding.encode_ordinary(word_bytes.tobytes().decode()), np.intp)
    counts[~encode_separately] = np.diff(
        np.searchsorted(sizes_to_offsets(token_bytes[tokens]), word_offsets)
    )
    return sum_segments(counts[word_ids], offsets)
