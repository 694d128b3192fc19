"""Multi-label toxicity classification with a classifier chain.

See Read et al., "Classifier Chains for Multi-label Classification" (2011). Each category has a logistic
regression model whose features are word presence and the probabilities of the preceding categories.
Later models are trained on out-of-fold probabilities, so their weights reflect how the earlier models
perform on unseen texts. Scoring is a single pass without a shuffle.

Word features are binary and not normalized by text length, since one insult makes a long text toxic too.
Each word's prefix (stem) is also a feature, which generalizes to word forms not seen in training.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    split,
)

from tickflow.functions.columns import any_of
from tickflow.llm.corpus import sample_labelled_texts, with_struct_fields
from tickflow.llm.optimize import minimize, sigmoid
from tickflow.llm.text import Words, to_list_array, map_texts, offsets_to_segment_ids
from tickflow.settings import SettingError
from tickflow.workspace import materialize

# Keywords that assign an abuse category to texts already labelled toxic. They never make a text toxic.
ABUSE_WORDS = {
    "name_calling": ("clown", "fool", "idiot", "imbecile", "jerk", "loser", "moron"),
    "contempt": (
        "disgusting",
        "dumb",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "stupid",
        "trash",
        "vile",
        "worthless",
    ),
}
ABUSE_CATEGORIES = (*ABUSE_WORDS, "other_abuse", "toxic")

# Minimum G statistic for a significant association between a word and a category (p = 0.001).
_MIN_EVIDENCE = 10.83
# A candidate word's ratio of in-category to out-of-category frequency must exceed this value.
_MIN_ASSOCIATION = 1.5
_REGULARIZATION = 1.0
_STEM_LENGTH = 4


@dataclass(frozen=True)
class _Presence:
    """A sparse binary document-term matrix with ``n_texts`` rows; entry ``i`` is (``texts[i]``, ``words[i]``)."""

    n_texts: int
    hashes: np.ndarray
    texts: np.ndarray
    words: np.ndarray

    def only(self, hashes: np.ndarray) -> "_Presence":
        """Filter to the words with the given distinct hashes, reindexed in that order."""
        word_ids = (
            pd.Index(hashes).get_indexer(self.hashes).astype(np.int32)[self.words]
        )
        return _Presence(
            self.n_texts, hashes, self.texts[word_ids >= 0], word_ids[word_ids >= 0]
        )

    def texts_with(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each word's document frequency among the texts selected by ``text_mask``."""
        return np.bincount(
            self.words[text_mask[self.texts]], minlength=len(self.hashes)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, giving the sum of word weights per text."""
        return np.bincount(self.texts, weights[self.words], self.n_texts)


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category. ``earlier_weights`` has one weight per earlier category, then the bias."""

    word_hashes: np.ndarray
    word_weights: np.ndarray
    earlier_weights: np.ndarray

    def predict(self, presence: _Presence, earlier: Sequence[np.ndarray]) -> np.ndarray:
        """Return each text's probability, given the probabilities of the earlier categories."""
        word_logits = presence.only(self.word_hashes).times(self.word_weights)
        return sigmoid(
            word_logits + self.earlier_weights @ _with_bias(earlier, presence.n_texts)
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Models keyed by category, in prediction order."""

    links: Mapping[str, CategoryModel]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``p_<category>`` for every category, and ``flagged`` if the last one is above ``threshold``.

        A null or empty text is scored like a text with no predictive words.
        """
        score_cols = [f"p_{category}" for category in self.links]
        hashes = np.unique(
            np.concatenate([model.word_hashes for model in self.links.values()])
        )

        def predict(texts: pa.Array) -> pa.Array:
            presence = _find_words(texts, hashes)
            probabilities = []
            for model in self.links.values():
                probabilities.append(model.predict(presence, probabilities))
            return pa.record_batch(probabilities, score_cols).to_struct_array()

        scored = with_struct_fields(
            docs,
            map_texts(predict, ", ".join(f"`{name}` double" for name in score_cols)),
        )
        return scored.withColumn("flagged", col(score_cols[-1]) > threshold)


def train_abuse_chain(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_chars: int = 64_000_000,
) -> ClassifierChain:
    """Fit a chain for :data:`ABUSE_CATEGORIES` from ``labels`` containing only ``doc_id`` and ``toxic``.

    Training uses a sample of at most ``max_documents`` labelled texts and ``max_chars`` characters.
    Toxic texts are categorized by :data:`ABUSE_WORDS`; those matching no keyword are ``other_abuse``.
    """
    sample = sample_labelled_texts(
        docs, labels.select("doc_id", "toxic"), max_documents, max_chars
    )
    is_toxic = col("toxic") > 0
    words = split(lower("text"), r"\P{L}+")
    category_flags = {
        name: is_toxic & arrays_overlap(words, lit(list(keywords)))
        for name, keywords in ABUSE_WORDS.items()
    }
    categorized = sample.withColumns(category_flags).withColumn(
        "other_abuse", is_toxic & ~any_of(map(col, category_flags))
    )
    return train_chain(categorized, ABUSE_CATEGORIES)


def train_chain(
    sample: DataFrame, categories: Sequence[str], folds: int = 4, max_words: int = 5000
) -> ClassifierChain:
    """Fit a chain on :func:`~tickflow.llm.corpus.sample_labelled_texts` output with a 0/1 column per category.

    Each model uses up to ``max_words`` words most strongly associated with its category; feature selection
    is repeated within every fold. A category with no positive examples is never predicted.
    """
    if folds < 2 or not categories:
        raise SettingError("a chain needs at least one category and two folds")
    labels = {
        f"label_{i}": col(category).cast("boolean")
        for i, category in enumerate(categories)
    }
    tokenized = sample.withColumns(
        {**labels, "words": map_texts(_extract_word_hashes, "array<int>")}
    )
    tokenized = materialize(tokenized.select("draw", "words", *labels))
    label_table = tokenized.drop("words").toArrow().sort_by("draw")
    targets = [label_table[label].to_numpy() for label in labels]
    presence = _collect_candidate_words(tokenized, label_table)
    fold_ids = label_table["draw"].to_numpy() % folds

    models, out_of_fold = {}, []
    for category, target in zip(categories, targets):
        models[category] = _fit(
            presence, out_of_fold, target, np.ones(len(target), bool), max_words
        )
        if len(models) < len(categories):
            held_out_probs = np.empty(len(target))
            for held_out in (fold_ids == fold for fold in range(folds)):
                fold_model = _fit(presence, out_of_fold, target, ~held_out, max_words)
                held_out_probs[held_out] = fold_model.predict(presence, out_of_fold)[
                    held_out
                ]
            out_of_fold.append(held_out_probs)
    return ClassifierChain(models)


def _find_words(texts: pa.Array, allowed_hashes: np.ndarray | None = None) -> _Presence:
    """Build the document-term matrix of words and stems, optionally restricted to ``allowed_hashes``."""
    words = Words.normalized(texts)
    stems = pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LENGTH)
    terms = pa.concat_arrays([words.vocabulary, stems]).dictionary_encode()
    term_bytes = terms.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, term_bytes), np.uint32, len(term_bytes)
    ).view(np.int32)
    is_allowed = (
        np.ones(len(hashes), bool)
        if allowed_hashes is None
        else np.isin(hashes, allowed_hashes)
    )

    text_ids = offsets_to_segment_ids(words.bounds)
    packed_pairs = []
    for word_to_term in np.split(terms.indices.to_numpy(), 2):
        positions = np.flatnonzero(is_allowed[word_to_term][words.ids])
        packed_pairs.append(
            text_ids[positions] << 32 | word_to_term[words.ids[positions]]
        )
    entries = np.sort(np.concatenate(packed_pairs))
    entries = entries[np.diff(entries, prepend=-1) > 0]
    return _Presence(len(texts), hashes, entries >> 32, entries & 0xFFFFFFFF)


def _extract_word_hashes(texts: pa.Array) -> pa.Array:
    presence = _find_words(texts)
    return to_list_array(
        presence.hashes[presence.words],
        np.searchsorted(presence.texts, np.arange(len(texts) + 1)),
    )


def _collect_candidate_words(tokenized: DataFrame, label_table: pa.Table) -> _Presence:
    """Collect the sample's document-term matrix, keeping only words associated with at least one category."""
    labels = [name for name in label_table.column_names if name != "draw"]

    def is_associated(label: str) -> Column:
        n_positive = int(label_table[label].to_numpy().sum())
        pos_freq = count_if(label)
        return (pos_freq >= 2) & (
            pos_freq * (len(label_table) - n_positive)
            > _MIN_ASSOCIATION * n_positive * (count("*") - pos_freq)
        )

    entries = tokenized.withColumn("word", explode("words"))
    candidates = (
        entries.groupBy("word")
        .agg(any_of(map(is_associated, labels)).alias("leans"))
        .where("leans")
    )
    matched = (
        entries.join(broadcast(candidates), "word", "left_semi")
        .select("draw", "word")
        .toArrow()
    )
    matched = matched.sort_by([("draw", "ascending"), ("word", "ascending")])
    hashes, word_ids = np.unique(matched["word"].to_numpy(), return_inverse=True)
    return _Presence(
        len(label_table),
        hashes,
        np.searchsorted(label_table["draw"].to_numpy(), matched["draw"].to_numpy()),
        word_ids,
    )


def _with_bias(earlier: Sequence[np.ndarray], n_texts: int) -> np.ndarray:
    return np.array([*earlier, np.ones(n_texts)])


def _select_predictive_words(
    presence: _Presence, positive: np.ndarray, negative: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log count ratios of the top positive-class words, ranked by G statistic."""
    class_sizes = np.array([[positive.sum()], [negative.sum()]]) + 1.0
    doc_freqs = (
        np.array([presence.texts_with(positive), presence.texts_with(negative)])
        + class_sizes / class_sizes.sum() / 2
    )
    observed = np.array([doc_freqs, class_sizes - doc_freqs])
    expected = observed.sum(1, keepdims=True) * class_sizes / class_sizes.sum()
    g_statistic = 2 * (observed * np.log(observed / expected)).sum((0, 1))
    log_ratios = np.subtract(*np.log(doc_freqs / class_sizes))
    selected = np.flatnonzero((g_statistic >= _MIN_EVIDENCE) & (log_ratios > 0))
    selected = selected[np.argsort(-g_statistic[selected], kind="stable")[:max_words]]
    return presence.hashes[selected], log_ratios[selected]


def _fit(
    presence: _Presence,
    earlier: Sequence[np.ndarray],
    target: np.ndarray,
    training: np.ndarray,
    max_words: int,
) -> CategoryModel:
    """Fit a logistic model on the ``training`` texts, scaling word features as in Wang and Manning (2012)."""
    hashes, scales = _select_predictive_words(
        presence, target & training, ~target & training, max_words
    )
    word_features = presence.only(hashes)
    dense_features = _with_bias(earlier, presence.n_texts)
    # A negative prior on the bias makes texts non-toxic by default.
    prior = np.append(np.zeros(len(hashes) + len(earlier)), -3.0)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            word_features.times(scales * parameters[: len(hashes)])
            + parameters[len(hashes) :] @ dense_features
        )
        errors = (sigmoid(logits) - target) * training
        offset = parameters - prior
        loss = (
            np.logaddexp(0, logits) - target * logits
        ) @ training + _REGULARIZATION / 2 * offset @ offset
        word_gradient = scales * np.bincount(
            word_features.words, errors[word_features.texts], len(hashes)
        )
        return (
            loss,
            np.concatenate((word_gradient, dense_features @ errors))
            + _REGULARIZATION * offset,
        )

    word_weights, earlier_weights = np.split(minimize(objective, prior), [len(hashes)])
    return CategoryModel(hashes, scales * word_weights, earlier_weights)
