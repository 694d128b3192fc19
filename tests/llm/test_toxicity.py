"""Test the classifier chain's accuracy on held-out labels and the features passed between its models."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import collect_column
from tickflow.llm import queries, toxicity
from tickflow.llm.corpus import sample_labelled_texts, read_table
from tickflow.llm.toxicity import train_abuse_chain, train_chain


@pytest.fixture(scope="module")
def sample(spark):
    """Build a synthetic sample where a text is toxic if it contains either of two marker words, one per category."""
    rng = random.Random(14)
    label_rows = [
        (doc_id, rng.random() < 0.15, rng.random() < 0.15) for doc_id in range(600)
    ]
    docs = [
        (doc_id, generate_text(rng, 30) + " grumkin" * rude + " Snarfle!" * threat)
        for doc_id, rude, threat in label_rows
    ]
    label_rows += [(None, True, True), (1, None, True)]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id long, rude boolean, threat boolean"
    )
    labels_df = labels_df.withColumn("toxic", col("rude") | col("threat"))
    return sample_labelled_texts(
        make_df(spark, "documents", docs + docs[:9]), labels_df, 1000, 10**6
    )


def test_distinguishes_categories_regardless_of_text_length(spark, sample):
    chain = train_chain(sample, ["rude", "threat", "toxic"])
    long_text = generate_text(random.Random(15), 100_000)
    texts = ["a GRUMKIN, he said", f"{long_text} snarfle", long_text, *EDGE_CASE_TEXTS]
    scored_df = chain.score(
        with_conflicting_columns(
            make_df(spark, "documents", enumerate(texts)), "p_rude", "flagged"
        )
    )
    assert collect_column(scored_df, "flagged", "doc_id") == [True, True] + [False] * (
        len(texts) - 2
    )
    rude_row, threat_row = scored_df.orderBy("doc_id").take(2)
    assert (
        rude_row.p_rude > 0.9 > 0.1 > rude_row.p_threat
        and threat_row.p_threat > 0.9 > 0.1 > threat_row.p_rude
    )
    assert (chain.links["toxic"].earlier_weights[:2] > 0).all()


def test_downstream_models_train_on_out_of_fold_probabilities(sample, monkeypatch):
    fit_calls, original_fit = [], toxicity._fit

    def spy_fit(word_presence, upstream_probs, target, train_mask, max_words):
        model = original_fit(
            word_presence, upstream_probs, target, train_mask, max_words
        )
        fit_calls.append(
            (
                list(upstream_probs),
                train_mask,
                model.predict(word_presence, upstream_probs),
            )
        )
        return model

    monkeypatch.setattr(toxicity, "_fit", spy_fit)
    train_chain(sample, ["rude", "toxic"], folds=3)
    _, *folds, ([out_of_fold_probs], _, _) = fit_calls
    assert (sum(~train_mask for _, train_mask, _ in folds) == 1).all()
    for _, train_mask, predictions in folds:
        assert np.array_equal(out_of_fold_probs[~train_mask], predictions[~train_mask])


def test_flags_agree_with_held_out_labels(spark, large_sample_data):
    docs_df, labels_df = (
        read_table(spark, large_sample_data, table) for table in ("documents", "labels")
    )
    chain = train_abuse_chain(docs_df, labels_df.filter("doc_id % 4 > 0"))
    scored_df = chain.score(docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"))
    flag_rates = dict(
        scored_df.groupBy("toxic").agg(avg(col("flagged").cast("int"))).collect()
    )
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01


def test_empty_labels_flag_nothing_and_empty_documents_return_no_rows(spark, tmp_path):
    rows = [(1, "some text"), (1, "some text"), (None, None)]
    scored_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path / "a", documents=rows)
    )
    assert [row.flagged for row in scored_df.collect()] == [False] * 3
    assert (
        queries.toxicity_scores(
            spark, write_corpus(tmp_path / "b", labels=[(1, 1, 1)])
        ).count()
        == 0
    )
