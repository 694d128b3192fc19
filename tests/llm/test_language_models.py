"""Test the unigram baseline against its formula, and context mixing for valid probabilities and predictive quality."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    ascii_lower,
    make_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
    write_corpus,
)
from tests.support.tables import assert_same_rows, collect_column, collect_rows
from tickflow.llm import context_mixing, queries
from tickflow.llm.context_mixing import train_context_mixing
from tickflow.llm.text import GOLDEN_RATIO_64
from tickflow.llm.unigram import train_unigram_model

RNG = random.Random(1)
ROWS = with_edge_case_rows(
    [generate_text(RNG, RNG.randrange(5, 400)) for _ in range(120)]
)


def reference_unigram_scores(train_rows, rows):
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_words(ascii_lower(text)), None]
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [
            counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        score = sum(math.log10((count + 0.5) / denominator) for count in token_counts)
        yield dict(
            doc_id=doc_id,
            n_tokens=len(token_counts),
            n_known=sum(map(bool, token_counts)),
            base_score=score,
        )


def reference_windows(text, order):
    encoded = ("\t" * order + " ".join(split_words(ascii_lower(text))) + "\n").encode()
    windows, word, low_bits = [], b"", 8 * (order + 1)
    for i, byte in enumerate(encoded[order:]):
        prefix_key = int.from_bytes(word) << 8 | len(word) if len(word) <= 5 else 6
        word_hash = prefix_key * int(GOLDEN_RATIO_64) % 2**64 >> 4
        windows.append(
            word_hash >> low_bits << low_bits
            | int.from_bytes(encoded[i : i + order + 1])
        )
        word = b"" if byte == ord(" ") else word + bytes([byte])
    return np.array(windows, np.uint64)


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixing(make_df(spark, "documents", ROWS))


@pytest.mark.parametrize("max_frequent_words", [0, 50])
def test_baseline_matches_reference_regardless_of_broadcast_size(
    spark, max_frequent_words
):
    baseline = train_unigram_model(
        make_df(spark, "documents", ROWS[::2]), max_frequent_words
    )
    assert len(baseline.frequent.value[0]) <= max_frequent_words
    docs = with_conflicting_columns(
        make_df(spark, "documents", ROWS), "word", "row", "rare"
    )
    assert_same_rows(
        baseline.score(docs, "doc_id"), reference_unigram_scores(ROWS[::2], ROWS)
    )


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    train_rows = [
        row
        for row in ROWS
        if row[0] is None or zlib.crc32(str(row[0]).encode()) % 5 != 1
    ]
    scored = collect_rows(
        queries.language_model_scores(spark, write_corpus(tmp_path, documents=ROWS))
    )
    expected = list(reference_unigram_scores(train_rows, ROWS))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scored], expected
    )
    assert sum(not row["held_out"] for row in scored) == len(train_rows)
    assert {row["train_tokens"] for row in scored} == {
        sum(row["n_tokens"] for row in scored if not row["held_out"])
    }
    for row in scored:
        assert (
            0
            > row["score"]
            == pytest.approx(-row["bits_per_byte"] * row["n_bytes"] * math.log10(2))
        )


def test_count_table_includes_every_corpus_bit(model):
    expected = np.zeros(len(model.counts.value))
    for _, text in ROWS:
        np.add.at(
            expected, model.predictors.cells(reference_windows(text, 4)).ravel(), 1
        )
    assert np.array_equal(model.counts.value, context_mixing._quantize_counts(expected))


def test_quantization_preserves_small_counts_and_approximates_large_counts():
    small = np.arange(33)
    large = np.geomspace(33, 1e14, 10_000)
    assert np.array_equal(context_mixing._quantize_counts(small), small)
    assert context_mixing._COUNT_LEVELS[
        context_mixing._quantize_counts(large)
    ] == pytest.approx(large, rel=0.072)


def test_context_mixing_beats_baseline_on_held_out_documents(spark, large_sample_data):
    held_out = queries.language_model_scores(spark, large_sample_data).filter(
        "held_out"
    )
    score, base_score = held_out.groupBy().sum("score", "base_score").first()
    assert score > base_score


@pytest.mark.parametrize("context", ["", "a de", "kilo", "?!?!", "ba kilomu"])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = np.arange(256, dtype=np.uint64) + (
        reference_windows(context, 4)[-1] >> 8 << 8
    )
    bit_probs = 1 / (1 + np.exp(-model.mix(windows).refined.astype(float)))
    assert bit_probs.prod(axis=1).sum() == pytest.approx(1, abs=1e-5)


def test_scores_match_per_bit_reference(spark, model):
    expected = []
    for doc_id, text in ROWS[-24:]:
        mixture = model.mix(reference_windows(text, 4))
        inputs = (
            np.stack((mixture.refined, *mixture.inputs[:2]), axis=-1)
            .reshape(-1, 3)
            .astype(float)
        )
        weights = np.array([1.0, 0, 0])
        gradient = np.zeros(3)
        score = 0.0
        for i, bit_inputs in enumerate(inputs, start=1):
            prob = 1 / (1 + math.exp(-weights @ bit_inputs))
            score = score + math.log10(prob)
            gradient = gradient + (1 - prob) * bit_inputs
            if i % (8 * context_mixing._BLOCK_BYTES) == 0:
                weights = weights + context_mixing._ADAPTATION_RATE * gradient
                gradient = np.zeros(3)
        expected.append(score)
    scored = model.score(
        with_conflicting_columns(make_df(spark, "documents", ROWS[-24:]), "score")
    )
    assert [row.score for row in scored.collect()] == pytest.approx(expected, rel=1e-4)
    assert scored.first().fields == "mine"


def test_learned_weights_beat_uniform_on_unseen_text_and_noise_scores_worst(
    spark, model
):
    rng = random.Random(2)
    text = generate_text(rng, 3000)
    docs = make_df(
        spark, "documents", [(0, text), (1, "".join(rng.sample(text, len(text))))]
    )
    original_bpb, shuffled_bpb = collect_column(
        model.score(docs), "bits_per_byte", "doc_id"
    )
    untrained = replace(
        model,
        weights=np.full_like(model.weights, 1 / 6),
        corrections=0 * model.corrections,
    )
    assert (
        original_bpb
        < collect_column(untrained.score(docs), "bits_per_byte", "doc_id")[0]
        < shuffled_bpb
    )
    # The synthetic text has an entropy of 1.7 bits per byte.
    assert 1.7 < original_bpb < 1.9


def test_detects_language_from_text_and_includes_prior_in_score(spark):
    rng = random.Random(4)
    vowel_map = str.maketrans("aeiou", "wxyqj")
    rows = [(doc_id, generate_text(rng, 200), "home") for doc_id in range(30)]
    rows += [
        (doc_id, generate_text(rng, 200).translate(vowel_map), "abroad")
        for doc_id in range(10)
    ]
    train_docs = with_conflicting_columns(
        make_df(spark, "documents", rows), "language", "name"
    )
    bilingual = train_context_mixing(train_docs, language=col("lang"))
    texts = [generate_text(rng, 50), generate_text(rng, 50).translate(vowel_map)]
    assert bilingual.languages.choose(
        context_mixing._encode_texts(pa.array(texts))
    ).tolist() == [1, 2]

    without_prior = replace(
        bilingual, languages=replace(bilingual.languages, name_costs=np.zeros(16))
    )
    mislabelled = make_df(
        spark, "documents", [(0, texts[0], "abroad"), (1, texts[1], None)]
    )
    log_priors = np.subtract(
        *(
            collect_column(model.score(mislabelled), "score", "doc_id")
            for model in (bilingual, without_prior)
        )
    )
    assert 10**log_priors == pytest.approx([0.75, 0.25])


@pytest.mark.parametrize(
    "names, shared", [([None], 1), ([None, *"abcdefghijklmnopqrs"], 0.25)]
)
def test_rare_and_null_languages_share_contexts(spark, names, shared):
    docs = make_df(
        spark,
        "documents",
        [(doc_id, "some words", name) for doc_id, name in enumerate(names)],
    )
    priors = np.exp(
        -train_context_mixing(docs, language=col("lang")).languages.name_costs
    )
    assert (priors[0], priors.sum()) == pytest.approx((shared, 1))


def test_chunked_scoring_matches_unchunked(model, monkeypatch):
    texts = pa.array([generate_text(random.Random(3), 5000)])
    unchunked = model._score_chunk(texts)
    monkeypatch.setattr(context_mixing, "CHUNK_BYTES", 2048)
    assert model._score_chunk(texts).to_pylist() == [
        pytest.approx(unchunked[0].as_py())
    ]


def test_empty_tables(spark, tmp_path):
    assert queries.language_model_scores(spark, write_corpus(tmp_path)).count() == 0
    untrained = train_context_mixing(make_df(spark, "documents", []), max_order=7)
    assert untrained.score(
        make_df(spark, "documents", [(1, "any text")])
    ).first().bits_per_byte == pytest.approx(8)
