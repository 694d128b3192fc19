"""End-to-end tests for the corpus CLI commands."""

import pytest

from tests.llm.support import write_corpus
from tests.support.tables import collect_column
from tickflow.llm.cli import main

ROWS = [
    (1, "one two three", "en", "web"),
    (2, "One  two three", "en", "books"),
    (3, None),
]


def test_prints_or_writes_result_and_refuses_to_overwrite(spark, tmp_path, capsys):
    command = [
        "near-duplicates",
        "--data",
        write_corpus(tmp_path / "corpus", documents=ROWS),
    ]
    output = str(tmp_path / "groups")
    main(command)
    assert "component_id" in capsys.readouterr().out
    main([*command, "--output", output])
    with pytest.raises(SystemExit, match="2"):
        main([*command, "--output", output])
    assert collect_column(spark.read.parquet(output), "component_id", "doc_id") == [
        1,
        1,
        3,
    ]


def test_count_tokens_is_idempotent_per_batch(spark, tmp_path):
    changes = f"{write_corpus(tmp_path / 'corpus', documents=ROWS)}/documents.parquet"
    for output in (tmp_path / "first", tmp_path / "second"):
        main(
            f"count-tokens --ledger {tmp_path}/ledger --batch 0 --changes {changes} --output {output}".split()
        )
        total = spark.read.parquet(str(output)).filter("level = 'corpus'").first()
        assert total.n_documents == 3 and total.n_tokens == 7


def test_convert_arc_writes_empty_output_for_empty_source(spark, tmp_path):
    (tmp_path / "old").mkdir()
    main(
        f"convert-arc --source {tmp_path}/old --target {tmp_path}/new --output {tmp_path}/index".split()
    )
    assert spark.read.parquet(f"{tmp_path}/index").count() == 0 and not list(
        (tmp_path / "new").iterdir()
    )
