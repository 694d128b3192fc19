"""Line-level boilerplate detection and document quality filtering.

A linear-chain conditional random field (CRF; Lafferty, McCallum and Pereira, 2001) combines each line's
features with the labels of adjacent lines, and Viterbi decoding finds the best label sequence for the
document. Scoring documents takes a single pass with no shuffle.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tickflow.llm.corpus import sample_labelled_texts, with_struct_fields
from tickflow.llm.optimize import minimize
from tickflow.llm.text import (
    Words,
    to_list_array,
    sizes_to_offsets,
    chunk_texts,
    map_texts,
    offsets_to_segment_ids,
    to_raw_bytes,
    sum_segments,
    hash_uint64,
)

BOILERPLATE, CONTENT = 0, 1
FEATURES = (
    "bias",
    "log_words",
    "is_short",
    "log_word_length",
    "share_of_document",
    "capitals",
    "digits",
    "symbols",
    "stops",
    "exclamations",
    "other_marks",
    "ends_sentence",
    "repeats_line",
    "repeated_words",
    "doubled_words",
    "has_notice",
)
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Byte classes counted per line. Any other byte is treated as the start of a letter.
_BYTE_KINDS = {
    "spaces": string.whitespace.encode(),
    "continuations": bytes(range(0x80, 0xC0)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>",
    "stops": b".,;:",
    "exclamations": b"!?",
    "other_marks": b"+/=@[\\]^_`{}~",
}
# Common phrases in legal notices and website boilerplate.
_BOILERPLATE_PATTERN = "all rights reserved|copyright|licensed under|released under|privacy policy|terms of use|cookies|click here"
_SHORT_LINE_WORDS = 20
_TEMPLATE_MIN_DOCUMENTS = 5
_MEAN_RUN_LINES, _CHAIN_LINES = 3, 32
_CHUNK_BYTES = 1024**2

_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    content_share double, boilerplate_lines array<int>
"""


@dataclass(frozen=True)
class LineModel:
    """Linear-chain CRF that scores ``weights @ features`` per content line, plus ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, content_scores: list[float]) -> list[int]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to content."""
        if not content_scores:
            return []
        (stay_boilerplate, to_content), (to_boilerplate, stay_content) = (
            self.transitions.tolist()
        )
        best_boilerplate = 0.0
        best_content = content_scores[0]
        backpointers = []
        for score in content_scores[1:]:
            backpointers.append(
                (
                    best_content + to_boilerplate
                    >= best_boilerplate + stay_boilerplate,
                    best_content + stay_content >= best_boilerplate + to_content,
                )
            )
            best_boilerplate, best_content = (
                max(best_content + to_boilerplate, best_boilerplate + stay_boilerplate),
                max(best_content + stay_content, best_boilerplate + to_content) + score,
            )
        labels = [int(best_content >= best_boilerplate)]
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


def assess_quality(
    docs: DataFrame, model: LineModel, min_content_share: float = 0.25
) -> DataFrame:
    """Add quality metrics, line labels and a ``kept`` flag to each document.

    Words are split on ASCII whitespace and lines on ``\\n``. The metrics are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``), ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in 5-grams that occur more than
    once). ``base_failed`` flags texts with fewer than 10 words or more than 20% repeated words.

    ``boilerplate_lines`` holds zero-based line numbers; blank lines are not labelled. ``content_share`` is
    the fraction of ``word_chars`` on content lines. A document is kept if it passes the base rules and that
    fraction is at least ``min_content_share``. A null or empty text has zero counts and is not kept.
    """
    scored = with_struct_fields(
        docs, map_texts(partial(_assess_texts, model), _RESULT_SCHEMA, _CHUNK_BYTES)
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    should_keep = ~base_failed & (col("content_share") >= min_content_share)
    return scored.withColumns({"base_failed": base_failed, "kept": should_keep})


def drop_low_quality(
    docs: DataFrame, model: LineModel, min_content_share: float = 0.25
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their original columns."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return (
        assess_quality(wrapped, model, min_content_share).where("kept").select("row.*")
    )


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_chars: int = 10_000_000,
) -> LineModel:
    """Train the CRF on a sample of at most ``max_documents`` labelled texts and ``max_chars`` characters.

    Only document-level labels are needed: ``labels`` has ``doc_id`` and ``quality`` (1 for good). Lines in
    good documents are labelled as content, except short lines that recur across the sample, such as
    menus and notices. With no labelled texts, the model classifies every line as content.
    """
    sample = sample_labelled_texts(
        docs, labels.select("doc_id", "quality"), max_documents, max_chars
    )
    sample = sample.toArrow().sort_by("draw")
    chunk_stats = [
        _LineStats(texts)
        for texts in chunk_texts(sample["text"].combine_chunks(), _CHUNK_BYTES)
    ]
    if not chunk_stats:
        return fit_crf(np.empty((0, len(FEATURES))), np.empty(0, int))
    features = np.concatenate([lines.features() for lines in chunk_stats])
    doc_indices = offsets_to_segment_ids(
        sizes_to_offsets(
            np.concatenate([np.diff(lines.bounds) for lines in chunk_stats])
        )
    )
    line_codes = (
        pa.concat_arrays([lines.texts for lines in chunk_stats])
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_frequency = (
        pd.Series(doc_indices).groupby(line_codes).transform("nunique").to_numpy()
    )
    is_template = (doc_frequency >= _TEMPLATE_MIN_DOCUMENTS) & (
        features[:, FEATURES.index("is_short")] > 0
    )
    line_labels = (
        (sample["quality"].to_numpy()[doc_indices] > 0) & ~is_template
    ).astype(int)
    # Labels apply to whole documents, so the model would learn that they never change between lines. To
    # avoid this, split the lines into short segments of random length and shuffle them into mixed sequences.
    segment_ids = np.cumsum(
        np.random.default_rng(0).random(len(doc_indices)) < 1 / _MEAN_RUN_LINES,
        dtype=np.uint64,
    )
    permutation = np.argsort(hash_uint64(segment_ids), kind="stable")
    return fit_crf(features[permutation], line_labels[permutation])


def fit_crf(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> LineModel:
    """Fit the CRF to a sequence of labelled lines, with a Gaussian prior that favours content.

    The sequence is split into equal-length chains so the likelihood computation can be vectorized.
    """
    prior = np.zeros(features.shape[1] + 4)
    prior[0] = 1.0
    remainder_start = len(labels) // _CHAIN_LINES * _CHAIN_LINES
    batches = [
        (
            features[rows].reshape(-1, length, features.shape[1]),
            labels[rows].reshape(-1, length),
        )
        for rows, length in (
            (slice(remainder_start), _CHAIN_LINES),
            (slice(remainder_start, None), len(labels) - remainder_start),
        )
        if len(labels[rows])
    ]

    def build_model(params: np.ndarray) -> LineModel:
        return LineModel(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        deviation = params - prior
        terms = [crf_loss(build_model(params), *batch) for batch in batches]
        terms.append((l2_penalty / 2 * deviation @ deviation, l2_penalty * deviation))
        return sum(loss for loss, _ in terms), sum(gradient for _, gradient in terms)

    return build_model(minimize(objective, prior))


def crf_loss(
    model: LineModel, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the negative log-likelihood and its gradient for equal-length chains using forward-backward."""
    scores = (features @ model.weights).T
    max_scores = np.maximum(scores, 0)
    emissions = np.exp(np.stack((-max_scores, scores - max_scores), axis=1))
    transitions = np.exp(model.transitions)
    forward = emissions.copy()
    scales = np.empty_like(scores)
    for t in range(len(scores)):
        if t:
            forward[t] *= transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(0)
        forward[t] /= scales[t]
    backward = np.ones_like(forward)
    expected_transitions = np.zeros((2, 2))
    for t in range(len(scores) - 1, 0, -1):
        weighted_backward = emissions[t] * backward[t] / scales[t]
        backward[t - 1] = transitions @ weighted_backward
        expected_transitions += transitions * (forward[t - 1] @ weighted_backward.T)

    observed_transitions = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    loss = (
        np.log(scales) + max_scores - scores * labels.T
    ).sum() - observed_transitions @ model.transitions.ravel()
    residuals = (forward * backward)[:, CONTENT].T - labels
    return loss, np.concatenate(
        (
            np.tensordot(residuals, features),
            expected_transitions.ravel() - observed_transitions,
        )
    )


class _LineStats:
    """Statistics for each non-blank line in a batch of texts. ``bounds`` holds each text's line offsets."""

    def __init__(self, texts: pa.Array) -> None:
        lines_by_text = pc.split_pattern(texts, "\n")
        all_lines = lines_by_text.flatten()
        all_bounds = lines_by_text.offsets.to_numpy()
        words = Words.verbatim(all_lines)
        has_word = np.diff(words.bounds) > 0
        word_bounds = sizes_to_offsets(np.diff(words.bounds)[has_word])

        self.texts = all_lines.filter(has_word)
        self.bounds = sizes_to_offsets(has_word)[all_bounds]
        self.owners = offsets_to_segment_ids(self.bounds)
        self.numbers = np.flatnonzero(has_word) - all_bounds[self.owners]
        self.n_words = np.diff(word_bounds)
        self.kinds = _count_byte_kinds(self.texts)
        self.chars = (
            pc.binary_length(self.texts).to_numpy()
            - self.kinds["spaces"]
            - self.kinds["continuations"]
        )
        line_codes = self.texts.dictionary_encode().indices.to_numpy()
        self.repeats_line = pd.Index(
            self.owners * len(line_codes) + line_codes
        ).duplicated()
        self.repeated_words = sum_segments(
            _flag_repeated_ngrams(words.ids, words.bounds[all_bounds]), word_bounds
        )
        repeats_previous = np.diff(words.ids, prepend=-1) == 0
        repeats_previous[word_bounds[:-1]] = False
        self.doubled_words = sum_segments(repeats_previous, word_bounds)

    def features(self) -> np.ndarray:
        """Return one row of :data:`FEATURES` per line. Character ratios are square-rooted to amplify small values."""
        last_characters = pc.utf8_slice_codeunits(
            pc.ascii_rtrim_whitespace(self.texts), -1
        )
        columns = {
            "bias": np.ones(len(self.texts)),
            "log_words": np.log(np.minimum(self.n_words / _SHORT_LINE_WORDS, 4)),
            "is_short": self.n_words <= _SHORT_LINE_WORDS,
            "log_word_length": np.log(self.chars / self.n_words / 5),
            "share_of_document": np.sqrt(
                self.chars / sum_segments(self.chars, self.bounds)[self.owners]
            ),
            **{kind: np.sqrt(count / self.chars) for kind, count in self.kinds.items()},
            "ends_sentence": pc.is_in(last_characters, pa.array(list('.!?"。'))),
            "repeats_line": self.repeats_line,
            "repeated_words": self.repeated_words / self.n_words,
            "doubled_words": self.doubled_words / self.n_words,
            "has_notice": pc.match_substring_regex(
                self.texts, _BOILERPLATE_PATTERN, ignore_case=True
            ),
        }
        return np.column_stack([np.asarray(columns[name], float) for name in FEATURES])


def _count_byte_kinds(lines: pa.Array) -> dict[str, np.ndarray]:
    n_kinds = len(_BYTE_KINDS) + 1
    kind_lookup = np.zeros(256, np.uint8)
    for kind, byte_values in enumerate(_BYTE_KINDS.values(), start=1):
        kind_lookup[list(byte_values)] = kind
    data, bounds = to_raw_bytes(lines)
    bin_indices = np.repeat(np.arange(len(lines)) * n_kinds, np.diff(bounds))
    bin_indices += np.frombuffer(
        data.tobytes().translate(kind_lookup.tobytes()), np.uint8
    )
    return dict(
        zip(
            _BYTE_KINDS,
            np.bincount(bin_indices, minlength=len(lines) * n_kinds)
            .reshape(-1, n_kinds)
            .T[1:],
        )
    )


def _flag_repeated_ngrams(word_ids: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once within the same text."""
    doc_indices = offsets_to_segment_ids(text_bounds)
    n_windows = max(0, len(word_ids) - REPEAT_WINDOW + 1)
    hashes = doc_indices[:n_windows].astype(np.uint64)
    ids_uint64 = word_ids.astype(np.uint64) + np.uint64(1)
    for offset in range(REPEAT_WINDOW):
        hashes = hash_uint64(hashes) + ids_uint64[offset : offset + n_windows]
    valid_starts = np.flatnonzero(
        doc_indices[:n_windows] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    repeated_starts = valid_starts[
        pd.Index(hashes[valid_starts]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _assess_texts(model: LineModel, texts: pa.Array) -> pa.Array:
    lines = _LineStats(texts)
    scores = (lines.features() @ model.weights).tolist()
    bounds = lines.bounds
    labels = np.array(
        [
            label
            for start, end in zip(bounds, bounds[1:])
            for label in model.decode(scores[start:end])
        ]
    )
    is_boilerplate = labels == BOILERPLATE
    word_chars = sum_segments(lines.chars, bounds)
    fields = {
        "n_words": sum_segments(lines.n_words, bounds),
        "word_chars": word_chars,
        "n_symbols": sum_segments(lines.kinds["symbols"], bounds),
        "n_dup_lines": sum_segments(lines.repeats_line, bounds),
        "n_repeat_words": sum_segments(lines.repeated_words, bounds),
        "content_share": sum_segments(lines.chars * ~is_boilerplate, bounds)
        / np.maximum(word_chars, 1),
        "boilerplate_lines": to_list_array(
            lines.numbers[is_boilerplate].astype(np.int32),
            sizes_to_offsets(is_boilerplate)[bounds],
        ),
    }
    return pa.record_batch(fields).to_struct_array()
