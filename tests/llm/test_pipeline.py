"""Test that each corpus pipeline stage removes exactly the injected cases it targets."""

import random

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tickflow.llm.corpus import TABLE_SCHEMAS, read_table
from tickflow.workspace import materialize

RNG = random.Random(21)
ITEM = generate_text(RNG, 28)
FOOTER = generate_text(RNG, 25)
ORIGINAL = generate_text(RNG, 3000)
TEXTS = {
    **{doc_id: generate_text(RNG, 150) for doc_id in range(30)},
    **{
        doc_id: " | ".join(generate_text(RNG, 90).split(" "))
        for doc_id in range(30, 40)
    },
    **{doc_id: f"{generate_text(RNG, 150)}\n{FOOTER}" for doc_id in range(40, 46)},
    50: ORIGINAL,
    51: ORIGINAL.upper().replace("É", "é").replace("Ö", "ö"),
    52: f"{ORIGINAL} more",
    60: f"{generate_text(RNG, 90)}\n{ITEM}",
    70: generate_text(RNG, 60_000),
    **dict(enumerate(EDGE_CASE_TEXTS, start=80)),
}
ROWS = [
    (doc_id, text, "xx", f"site{doc_id % 7}", len(text or ""))
    for doc_id, text in TEXTS.items()
]
AUXILIARY_TABLES = dict(
    labels=[(doc_id, int(doc_id < 30), 0) for doc_id in range(0, 40, 2)],
    benchmark=[(1, ITEM)],
)


def test_each_stage_removes_expected_content(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[*ROWS, ROWS[0]], **AUXILIARY_TABLES)
    docs = read_table(spark, data_dir, "documents")
    dropped_ids = []
    remaining_ids = [set(TEXTS)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert dict(docs.dtypes) == TABLE_SCHEMAS["documents"]
        rows = docs.collect()
        remaining_ids.append({row.doc_id for row in rows})
        dropped_ids.append(remaining_ids[-2] - remaining_ids[-1])
    assert dropped_ids == [{*range(30, 40), *range(80, 88)}, set(), {51, 52}, {60}]
    assert [row.doc_id for row in rows if FOOTER in row.text] == [45]
    assert len(rows) == len(remaining_ids[-1]) and all(
        row.n_chars == len(row.text) for row in rows
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == remaining_ids[-1]


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=ROWS, **AUXILIARY_TABLES)
    rows = [(None, None), (1, ""), (None, TEXTS[0]), (2, TEXTS[1]), (2, TEXTS[1])]
    docs = with_conflicting_columns(
        make_df(spark, "documents", rows), "kept", "n_tokens", "cluster", "fingerprint"
    )
    assert [
        len(stage(spark, docs, data_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ] == [3, 5, 3, 5, 4]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
