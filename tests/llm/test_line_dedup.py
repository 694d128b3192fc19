"""Test line deduplication against Python and SQL reference implementations."""

import random
import string
from collections import defaultdict

import pytest

from tests.llm.support import (
    ascii_lower,
    make_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
    with_edge_case_rows,
    write_corpus,
)
from tests.support.tables import assert_same_rows, explain_plan
from tickflow.llm import queries
from tickflow.llm.line_dedup import (
    LineDedupRule,
    build_keep_bitmaps,
    remove_repeated_lines,
)


def make_corpus():
    rng = random.Random(4)
    shared_lines = [
        "a" * 39,
        "b" * 40,
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "\U0001f600" * 39,
        *(generate_text(rng, 12) for _ in range(40)),
    ]
    hot_line = generate_text(rng, 12)

    def generate_line():
        text = rng.choice(
            [rng.choice(shared_lines), hot_line, generate_text(rng, 9), ""]
        )
        return rng.choice(
            [text, f" \t{text}\r", f"\x0b{text}\x0c", text.upper(), f" {text}"]
        )

    sizes = [rng.randrange(1, 12) for _ in range(100)]
    return with_edge_case_rows(
        [
            "\n".join(generate_line() for _ in range(size))
            for size in [64, 65, 300, *sizes, 130]
        ]
    )


def reference_line_dedup(rows, rule):
    def normalize_line(line):
        return ascii_lower(line.strip(string.whitespace))

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize_line(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = []
        seen = set()
        for line, key in zip(lines, map(normalize_line, lines)):
            is_repeated = (
                len(key) >= rule.min_key_chars
                and len(doc_ids_by_key[key]) >= rule.min_documents
            )
            is_canonical = doc_id == max(
                doc_ids_by_key[key] - {None}, default=None
            ) and (rule.keep_repeats or key not in seen)
            kept_lines += [line] * (is_canonical or not is_repeated)
            seen.add(key)
        yield dict(
            doc_id=doc_id,
            text="\n".join(kept_lines),
            n_lines=len(lines),
            n_dropped=len(lines) - len(kept_lines),
        )


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupRule(),
        LineDedupRule(min_key_chars=1, min_documents=1, keep_repeats=False),
    ],
)
def test_line_dedup_matches_python_reference(spark, rule):
    rows = make_corpus()
    docs = with_conflicting_columns(
        make_df(spark, "documents", rows), "keep_bitmap", "line", "position", "n_lines"
    )
    cleaned = remove_repeated_lines(docs, rule).select(
        "doc_id", "text", "n_lines", "n_dropped", "keep_bitmap"
    )
    assert_same_rows(
        cleaned,
        (dict(row, keep_bitmap="mine") for row in reference_line_dedup(rows, rule)),
    )


def test_query_matches_sql_reference(spark, sample_data, tmp_path):
    for data_dir in (
        sample_data,
        write_corpus(tmp_path / "odd", documents=make_corpus()),
        write_corpus(tmp_path / "empty"),
    ):
        assert_same_rows(
            queries.deduplicated_lines(spark, data_dir),
            run_sql(data_dir, queries.DEDUPLICATED_LINES_SQL),
        )


def test_bitmaps_contain_only_blocks_with_dropped_lines(spark):
    line = "a line that is long enough to be worth removing"
    docs = make_df(
        spark,
        "documents",
        [(0, "\n" * 130 + line), *((doc_id, line) for doc_id in range(1, 5))],
    )
    bitmaps = build_keep_bitmaps(docs)
    assert {row.row_key.doc_id: row.keep_bitmap for row in bitmaps.collect()} == {
        0: {2: ~0b100},
        **{doc_id: {0: ~1} for doc_id in (1, 2, 3)},
    }
    plan = explain_plan(bitmaps)
    assert (
        "rangepartitioning(hash" in plan
        and "text#" not in plan
        and "Python" not in plan
    )
