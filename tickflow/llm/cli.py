"""Command-line interface for text corpus jobs."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickflow import filesystem
from tickflow.llm import queries
from tickflow.llm.arc_conversion import convert_arc_to_warc
from tickflow.llm.token_ledger import TokenLedger, roll_up
from tickflow.llm.tokenizing import Vocabulary
from tickflow.session import get_spark_session
from tickflow.settings import SettingError
from tickflow.workspace import write_and_reload

CORPUS_COMMANDS = {
    "score": queries.language_model_scores,
    "pack": queries.packed_sequences,
    "repeated-lines": queries.deduplicated_lines,
    "quality": queries.quality_verdicts,
    "leaks": queries.benchmark_leaks,
    "toxicity": queries.toxicity_scores,
    "pseudonymize": queries.pseudonymized_texts,
    "near-duplicates": queries.near_duplicates,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with status 2 on a missing or invalid setting; job failures propagate."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = get_spark_session("tickflow.llm")
    try:
        if options.output and filesystem.exists(spark, options.output):
            raise SettingError(f"{options.output} exists already")
        result_df = options.action(spark, options)
    except SettingError as error:
        parser.error(str(error))
    if options.output:
        write_and_reload(result_df, options.output)
    else:
        result_df.show(options.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickflow.llm", description="Spark jobs that prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[..., DataFrame], description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=description.splitlines()[0])
        subparser.add_argument(
            "--output",
            help="new folder for the result; without it, some rows are printed",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )
        subparser.set_defaults(action=action)
        return subparser

    for name, query in CORPUS_COMMANDS.items():
        add_command(name, partial(_run_query, query), query.__doc__).add_argument(
            "--data", required=True, help="corpus folder"
        )

    convert_parser = add_command("convert-arc", _convert_arc, _convert_arc.__doc__)
    convert_parser.add_argument("--source", required=True, help="folder of ARC files")
    convert_parser.add_argument(
        "--target", required=True, help="new folder for the WARC files"
    )

    count_parser = add_command("count-tokens", _count_tokens, _count_tokens.__doc__)
    count_parser.add_argument("--ledger", required=True, help="folder of the ledger")
    count_parser.add_argument(
        "--batch",
        required=True,
        type=int,
        help="number of this batch; a repeated one counts once",
    )
    count_parser.add_argument(
        "--changes",
        required=True,
        help="Parquet table of documents, with an optional column deleted",
    )
    count_parser.add_argument(
        "--vocabularies",
        nargs="+",
        default=[queries.VOCABULARY_FILE],
        help="files in TOKENIZER_DIR",
    )
    return parser


def _run_query(
    query: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return query(spark, options.data)


def _convert_arc(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Convert a crawl from ARC to WARC, and list its records."""
    return convert_arc_to_warc(spark, options.source, options.target)


def _count_tokens(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply a batch of new, revised and deleted documents to a ledger, and report its token totals."""
    ledger = TokenLedger(options.ledger)
    changes_df = spark.read.parquet(options.changes)
    if "deleted" not in map(str.lower, changes_df.columns):
        changes_df = changes_df.selectExpr("*", "false AS deleted")
    ledger.commit(
        options.batch,
        changes_df,
        [Vocabulary.load(name) for name in options.vocabularies],
    )
    return roll_up(ledger.totals(spark))
