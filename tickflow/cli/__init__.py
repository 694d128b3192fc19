"""Tickflow CLI. Every option has an environment variable, e.g. ``TICKFLOW_KAFKA_SERVERS`` for ``--kafka-servers``."""

import argparse
import logging
from collections.abc import Sequence

from tickflow.cli import reading, streams, upkeep
from tickflow.cli.options import Invocation
from tickflow.settings import SettingError


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Missing or invalid settings exit with status 2; job failures propagate as exceptions."""
    parser = argparse.ArgumentParser(
        prog="tickflow", description="Spark jobs for a market trade feed."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for group in (upkeep.commands, streams.commands, reading.commands):
        group.add_to(subparsers)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickflow").setLevel(logging.INFO)
    try:
        options.action(Invocation(**vars(options)))
    except SettingError as error:
        parser.error(str(error))
