"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickflow.llm.corpus import TABLE_SCHEMAS

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_SYLLABLES = "ba de ki lo mu na pe ri so tu vé zö".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "Two  WORDS",
    " ÉCOLE école Straße \x1c İ \U0001f600 \x00   end\r\n",
    "x" * 300,
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, words_per_line: int = 30) -> str:
    """Generate random sentences in which short words recur often and long ones rarely."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 3, 4))))
        for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the texts and add edge-case texts, a duplicate row, a duplicate ID, a negative ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[2]),
        (-5, texts[3]),
        (None, texts[4]),
        (None, texts[5]),
        (None, None),
    ]


def make_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    """Build a corpus table from tuples, which may omit trailing columns."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows)).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return docs.withColumns(
        {
            name: lit("mine")
            for name in (*names, "row_key", "fields", "attached_key", "count")
        }
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to a directory as Parquet. Omitted tables are written with no rows."""
    corpus_dir.mkdir(exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            corpus_dir / f"{table}.parquet",
        )
    return str(corpus_dir)


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement)).to_pylist()
