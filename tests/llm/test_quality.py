"""Test quality counts against a Python reference, the CRF against brute force, and verdicts against held-out labels."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    make_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
    write_corpus,
)
from tests.support.tables import assert_same_rows, explain_plan
from tickflow.llm import queries
from tickflow.llm.corpus import sample_labelled_texts, read_table
from tickflow.llm.quality import (
    LineModel,
    crf_loss,
    drop_low_quality,
    assess_quality,
    train_line_model,
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return dict(
        doc_id=doc_id,
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=sum(character in "#*$%&|<>" for character in text or ""),
        n_dup_lines=sum(
            count - 1 for line, count in Counter(lines).items() if split_words(line)
        ),
        n_repeat_words=len(repeated_positions),
        base_failed=failed,
        kept=not failed,
    )


def path_score(model, scores, labels):
    return np.dot(scores, labels) + sum(
        model.transitions[transition] for transition in pairwise(labels)
    )


def test_counts_match_reference_and_only_base_rules_apply_without_labels(
    spark, tmp_path
):
    rng = random.Random(7)
    fragments = ["a ", "A ", "b\n", "#é<\t", "\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(150)]
    boundary_text = " ".join(map(str, [*range(5), *range(45)]))
    rows = with_edge_case_rows(
        [
            *texts,
            boundary_text,
            boundary_text[:-3],
            "w " * 5,
            "w " * 6,
            generate_text(rng, 200_000),
        ]
    )
    expected = [reference_counts(*row) for row in rows]
    verdicts = queries.quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(verdicts.select(*expected[0]), expected)


def test_viterbi_finds_optimal_label_sequence():
    rng = np.random.default_rng(8)
    for length in [*range(8)] * 20:
        model, scores = LineModel(np.empty(0), rng.normal(size=(2, 2))), rng.normal(
            size=length
        )
        best_path = max(
            product((0, 1), repeat=length),
            key=lambda labels: path_score(model, scores, labels),
        )
        assert model.decode(scores.tolist()) == list(best_path)
    assert LineModel(np.empty(0), np.zeros((2, 2))).decode([0.0, 0.0]) == [1, 1]


def test_crf_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(9)
    features = rng.normal(size=(3, 5, 2))
    labels = rng.integers(2, size=(3, 5))
    params = rng.normal(size=6)

    def reference_loss(params):
        model = LineModel(params[:2], params[2:].reshape(2, 2))
        return sum(
            np.logaddexp.reduce(
                [path_score(model, scores, path) for path in product((0, 1), repeat=5)]
            )
            - path_score(model, scores, true_path)
            for scores, true_path in zip(features @ model.weights, labels)
        )

    loss, gradient = crf_loss(
        LineModel(params[:2], params[2:].reshape(2, 2)), features, labels
    )
    assert loss == pytest.approx(reference_loss(params))
    assert gradient == pytest.approx(
        [(reference_loss(params + step) - loss) / 1e-6 for step in 1e-6 * np.eye(6)],
        abs=1e-4,
    )


def test_labels_each_line_and_filters_by_boilerplate_ratio(spark):
    rng = random.Random(10)

    def generate_menu():
        return " | ".join(generate_text(rng, 30).split())

    good_rows = [
        (doc_id, f"{generate_text(rng, 120)}\nAll rights reserved.")
        for doc_id in range(60)
    ]
    bad_rows = [
        (doc_id, f"{generate_menu()}\n{generate_menu()}") for doc_id in range(60, 90)
    ]
    labels = [
        *((doc_id, int(doc_id < 60)) for doc_id in range(90)),
        (None, 0),
        (3, None),
        (3, 1),
    ]
    model = train_line_model(
        make_df(spark, "documents", good_rows + bad_rows),
        make_df(spark, "labels", labels),
    )

    article = "\n".join(
        [
            generate_menu(),
            generate_text(rng, 60),
            "",
            generate_menu(),
            generate_text(rng, 60),
            "All rights reserved.",
        ]
    )
    index_page = "\n".join(
        [*(generate_menu() for _ in range(5)), generate_text(rng, 30)]
    )
    docs = with_conflicting_columns(
        make_df(spark, "documents", [(1, article), (2, index_page)]),
        "kept",
        "row",
        "n_words",
    )
    verdicts = assess_quality(docs, model)
    assert [(row.boilerplate_lines, row.kept) for row in verdicts.collect()] == [
        ([0, 4, 7], True),
        ([*range(5)], False),
    ]
    assert drop_low_quality(docs, model).collect() == docs.take(1)
    assert "Exchange" not in explain_plan(verdicts)


def test_verdicts_agree_with_held_out_labels(spark, large_sample_data):
    docs, labels = (
        read_table(spark, large_sample_data, table) for table in ("documents", "labels")
    )
    model = train_line_model(docs, labels.filter("doc_id % 2 = 0"))
    verdicts = assess_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rates = dict(
        verdicts.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_training_sample_respects_size_limits(spark):
    docs = make_df(
        spark, "documents", [(doc_id, f"{doc_id:010}") for doc_id in range(100)] * 2
    )
    labels = make_df(spark, "labels", [(doc_id, 1, 0) for doc_id in range(100)])
    assert (
        sample_labelled_texts(docs, labels, max_documents=30, max_chars=10_000).count()
        == 30
    )
    assert (
        sample_labelled_texts(docs, labels, max_documents=30, max_chars=125).count()
        == 12
    )


def test_empty_table_produces_no_verdicts(spark, tmp_path):
    assert queries.quality_verdicts(spark, write_corpus(tmp_path)).count() == 0
