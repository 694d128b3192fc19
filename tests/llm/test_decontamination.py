"""Test the seeded leak search against brute-force alignment of every document with every benchmark item."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    make_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    write_corpus,
)
from tickflow.llm import queries
from tickflow.llm.decontamination import (
    LeakRule,
    align,
    drop_leaks,
    find_leaks,
    mark_leaks,
)

RNG = random.Random(11)
ITEMS = [generate_text(RNG, size) for size in (6, 12, 25, 40, 60)]
BENCHMARK = [
    *enumerate(ITEMS),
    (2, ITEMS[2]),
    (7, None),
    (8, ""),
    (9, "ba de"),
    (None, generate_text(RNG, 20)),
]


def reference_alignment_score(item, passage):
    prev_row, best = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        prev_row, best = row, max(best, *row)
    return best


def reference_tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def perturb_text(rng, text, interval):
    """Substitute, delete or insert a word every ``interval`` words."""
    edits = (lambda word: "other", lambda word: "", lambda word: f"{word} added")
    return " ".join(
        word if i % interval else rng.choice(edits)(word)
        for i, word in enumerate(text.split(), start=1)
    )


def make_corpus():
    rng = random.Random(12)
    transforms = (
        lambda item: item,
        lambda item: "“" + "!! ".join(item.upper().split()) + "”",
        lambda item: perturb_text(rng, item, 4),
        lambda item: " ".join(item.split()[:14]),
        lambda item: " ".join(item.split()[:5]),
    )
    injected = [
        f"{generate_text(rng, 30)} {transform(item)} {generate_text(rng, 30)}"
        for transform in transforms
        for item in ITEMS
    ]
    halves = [" ".join(ITEMS[1].split()[:6]), " ".join(ITEMS[1].split()[6:])]
    clean = [generate_text(rng, 80) for _ in range(20)]
    return with_edge_case_rows(
        [*injected, *halves, " ".join(ITEMS * 2), BENCHMARK[-1][1], *clean]
    )


@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
def test_alignment_matches_smith_waterman_reference(item, passage):
    score, item_end, passage_end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item[:item_end], passage[:passage_end])
    )


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_find_leaks_matches_brute_force_alignment(spark, block_bytes):
    rule, expected = LeakRule(), set()
    for doc_id, text in make_corpus():
        for item_id, words in (
            (item_id, reference_tokenize(item)) for item_id, item in BENCHMARK
        ):
            score = reference_alignment_score(words, reference_tokenize(text))
            if len(words) >= rule.min_item_words and score >= rule.required_score(
                len(words)
            ):
                expected.add((doc_id, item_id, score))
    leaks = find_leaks(
        make_df(spark, "documents", make_corpus()),
        make_df(spark, "benchmark", BENCHMARK),
        rule,
        block_bytes,
    )
    assert set(leaks.select("doc_id", "item_id", "score").collect()) == expected
    assert {(12, 2), (13, 3), (14, 4)} <= {leak[:2] for leak in expected}


def test_locates_leaks_at_end_of_long_text_and_in_all_duplicates(spark):
    rng = random.Random(13)
    rows = [
        (0, f"{generate_text(rng, 100_000)} {ITEMS[2]} {ITEMS[2]}"),
        (0, "another text under this id"),
        (1, None),
    ]
    rows += [
        (doc_id, perturb_text(random.Random(0), ITEMS[3], 3))
        for doc_id in range(2, 500)
    ]
    docs = with_conflicting_columns(
        make_df(spark, "documents", rows), "summary", "score", "leaks"
    )
    leaks = find_leaks(
        docs, with_conflicting_columns(make_df(spark, "benchmark", BENCHMARK), "doc_id")
    )
    marked = mark_leaks(docs, leaks).filter("doc_id = 0 AND contaminated")
    assert marked.select(
        "item_id", "similarity", "first_word", "last_word", "n_items", "summary"
    ).collect() == [(2, 1.0, 100_000, 100_024, 1, "mine")]
    assert sorted(drop_leaks(docs, leaks).collect()) == docs.collect()[1:3]


def test_empty_tables(spark, tmp_path):
    assert (
        queries.benchmark_leaks(
            spark, write_corpus(tmp_path / "a", benchmark=BENCHMARK)
        ).count()
        == 0
    )
    marked = queries.benchmark_leaks(
        spark, write_corpus(tmp_path / "b", documents=make_corpus())
    ).collect()
    assert len(marked) == len(make_corpus()) and not any(
        row.contaminated for row in marked
    )
