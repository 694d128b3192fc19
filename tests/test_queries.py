"""Check every deterministic query against its SQL or pure-Python reference implementation."""

import json
import re
from pathlib import Path

import pytest

from tests.support import brute_force
from tests.support.tables import assert_same_rows, explain_plan, collect_rows, run_sql
from tickflow.plans.index import get_named_queries, get_sql_statements

QUERIES = get_named_queries()
STATEMENTS = get_sql_statements()
QUERIES_WITH_REFERENCE = sorted(
    name for name in QUERIES if name in STATEMENTS or hasattr(brute_force, name)
)
UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
GENERATED_COLUMNS = (
    "uuid",
    "ingest_timestamp",
    "last_processed",
    "processing_time",
    "mean_processing_time",
)
EMPTY_INPUT_ROW_COUNTS = {"processing_time_metrics": 1, "stream_consumer_metrics": 1}


def check_query(spark, name, data_dir):
    """Compare a query's rows with its reference. Generated UUIDs and wall-clock times are only checked for validity."""
    statement = STATEMENTS.get(name)
    expected = (
        run_sql(data_dir, statement)
        if statement
        else list(getattr(brute_force, name)(data_dir))
    )
    assert expected, "the data set does not exercise this query"
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", explain_plan(result)
    )
    actual = collect_rows(result)
    for column in (set(GENERATED_COLUMNS) & set(result.columns)) - expected[0].keys():
        values = [row.pop(column) for row in actual]
        assert None not in values
        if column == "uuid":
            assert len(set(values)) == len(values) and all(
                map(UUID_PATTERN.fullmatch, values)
            )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_matches_reference_on_sample_data(spark, sample_data, name):
    check_query(spark, name, sample_data)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_matches_reference_on_edge_cases_with_small_slices(
    spark, awkward_data, small_slices, name
):
    check_query(spark, name, awkward_data)


def test_json_lines_round_trip_to_decoded_envelopes(spark, awkward_data):
    def parse_json_row(row):
        text = row.pop("json_text")
        document = json.loads(text)
        assert (
            "\n" not in text
            and list(document) == ["data", "type"]
            and document["type"] == row["msg_type"]
        )
        assert [list(trade) for trade in document["data"]] == [list("cpstv")] * row.pop(
            "trade_count"
        )
        return dict(
            row,
            decoded=True,
            trades=[
                dict(t, p=float(t["p"]), v=float(t["v"])) for t in document["data"]
            ],
        )

    expected = (
        row
        for row in brute_force.decode_topic_envelopes(awkward_data)
        if row["decoded"]
    )
    assert_same_rows(
        map(
            parse_json_row, collect_rows(QUERIES["topic_to_json"](spark, awkward_data))
        ),
        expected,
    )


def test_every_sql_statement_has_a_matching_query():
    assert STATEMENTS.keys() <= QUERIES.keys()


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert set(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == QUERIES.keys()
