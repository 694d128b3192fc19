"""Shared CLI options and the objects built from them."""

import argparse
import json
import os
from collections.abc import Callable
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession

from tickflow.session import get_spark_session
from tickflow.settings import SettingError
from tickflow.sources.frames import FRAME_FORMATS, FrameSource
from tickflow.sources.topics import STARTING_OFFSETS, FolderTopic, KafkaTopic, Topic
from tickflow.streaming.catch_up import MAX_RECORDS
from tickflow.streaming.kinds import STREAM_TABLES
from tickflow.streaming.runner import Progress
from tickflow.tables.market import Market
from tickflow.tables.retention import Retention

TOPIC_OPTIONS = "topic_folder kafka_servers kafka_options topic_name start"


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def connector_options(text: str) -> dict[str, str]:
    """Parse connector options from a JSON object. Errors omit the input because it may contain credentials."""
    try:
        return {
            key: value if isinstance(value, str) else json.dumps(value)
            for key, value in json.loads(text).items()
        }
    except (ValueError, AttributeError):
        raise argparse.ArgumentTypeError("expected a JSON object") from None


OPTIONS = {
    "frames": {"help": "file or folder of captured frames"},
    "frame_format": {
        "help": "format of the captured frames",
        "choices": FRAME_FORMATS,
        "default": "parquet",
    },
    "topic_folder": {"help": "file or folder that holds the topic"},
    "kafka_servers": {
        "help": "bootstrap servers of the Kafka cluster that holds the topic"
    },
    "kafka_options": {
        "help": "further connector options as a JSON object",
        "type": connector_options,
        "default": "{}",
    },
    "topic_name": {"help": "name of the topic", "default": "trades"},
    "start": {
        "help": "where to begin without saved progress",
        "choices": STARTING_OFFSETS,
        "default": "earliest",
    },
    "group": {"help": "name of the consumer group"},
    "schema": {"help": "Avro schema file of a message; the bundled one by default"},
    "schema_registry": {"help": "folder of schema versions named 1.avsc, 2.avsc, ..."},
    "tables": {"help": "storage location of the trades and averages tables"},
    "namespace": {"help": "catalog namespace of those tables", "default": "market"},
    "cassandra_keyspace": {
        "help": "write trades to this Cassandra keyspace instead of --tables"
    },
    "cassandra_table": {
        "help": "name of the table in that keyspace",
        "default": "trades",
    },
    "store_format": {
        "help": "Spark format of the outside store",
        "default": "org.apache.spark.sql.cassandra",
    },
    "store_options": {
        "help": "that format's options as a JSON object",
        "type": connector_options,
        "default": "{}",
    },
    "max_records": {"help": "records per batch", "type": int, "default": MAX_RECORDS},
    "present": {
        "help": "moment from which ages count; that of the newest record by default",
        "type": moment,
    },
    "retention_hours": {
        "help": "age at which records expire",
        "type": float,
        "default": Retention.hours,
    },
    "retention_bytes": {
        "help": "payload bytes kept per partition",
        "type": int,
        "default": Retention.partition_bytes,
    },
    "checkpoint": {"help": "shared folder for the job's saved progress"},
    "interval": {
        "help": "seconds between batches; without it the job stops when its input is used up",
        "type": float,
    },
    "run": {
        "help": "number of this run, stored with the rows it writes",
        "type": int,
        "default": 1,
    },
    "on_corrupt": {
        "help": "what a corrupt payload does",
        "choices": ("quarantine", "fail"),
        "default": "quarantine",
    },
    "kind": {"help": "what a stream's table holds", "choices": STREAM_TABLES},
    "location": {
        "help": "that table's folder; for the kinds seen-..., the job's checkpoint"
    },
    "quarantine": {"help": "folder for refused input"},
    "output": {"help": "folder for the result"},
    "subscriptions": {"help": "subscriptions table that limits the symbols"},
    "trade_log": {"help": "table of raw trades"},
    "stored_trades": {"help": "exported trades table"},
    "envelopes": {"help": "archive of parsed messages"},
    "consumer_log": {"help": "log of the consumer groups"},
    "requests": {"help": "table of API requests"},
    "max_requests": {
        "help": "admissions per window and client",
        "type": int,
        "default": 30,
    },
    "window_seconds": {"help": "length of that window", "type": int, "default": 60},
    "threshold": {
        "help": "price move that raises an alert",
        "type": float,
        "default": 0.01,
    },
    "profiles": {"help": "folder of learned symbol profiles"},
    "data": {"help": "data set folder with one <table>.parquet per table"},
    "name": {"help": "name of a query; see the command 'queries'"},
    "symbol": {"help": "symbol, spelled exactly"},
    "since": {"help": "start of the time range, included", "type": moment},
    "until": {"help": "end of the time range, excluded", "type": moment},
    "uuid": {"help": "id of a trade"},
    "count": {"help": "trades per symbol", "type": int, "default": 1},
    "show": {
        "help": "rows to print if there is no --output",
        "type": int,
        "default": 20,
    },
}


class Invocation(argparse.Namespace):
    """Parsed options for a single command invocation."""

    @cached_property
    def spark(self) -> SparkSession:
        """The lazily initialized Spark session."""
        return get_spark_session(f"tickflow {self.action.__name__}")

    @property
    def source(self) -> FrameSource:
        """The source of captured frames."""
        return FrameSource(self.frames, self.frame_format)

    @property
    def topic(self) -> Topic:
        """The configured file-backed or Kafka topic."""
        if bool(self.topic_folder) == bool(self.kafka_servers):
            raise SettingError("give either --topic-folder or --kafka-servers")
        if self.topic_folder:
            return FolderTopic(self.topic_folder, self.topic_name, self.start)
        return KafkaTopic(
            self.kafka_servers, self.topic_name, self.start, self.kafka_options
        )

    @property
    def market(self) -> Market:
        """The trades and averages tables."""
        return Market(self.tables, self.namespace)

    @property
    def progress(self) -> Progress:
        """The job's checkpoint location and trigger interval."""
        return Progress(self.checkpoint, self.interval)


Action = Callable[[Invocation], None]


class CommandGroup:
    """A registry of subcommands, using each function's name as the command and its docstring as the help text."""

    def __init__(self) -> None:
        self._commands: list[tuple[Action, list[str], list[str]]] = []

    def add(self, required: str = "", optional: str = "") -> Callable[[Action], Action]:
        """Return a decorator that registers a command with space-separated ``required`` and ``optional`` options."""

        def register(action: Action) -> Action:
            self._commands.append((action, required.split(), optional.split()))
            return action

        return register

    def add_to(self, subparsers: argparse._SubParsersAction) -> None:
        """Add a subparser for each registered command."""
        for action, required, optional in self._commands:
            name = action.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=action.__doc__, description=action.__doc__
            )
            parser.set_defaults(action=action)
            for option in required + optional:
                option_kwargs = {**OPTIONS[option], "required": option in required}
                if env_value := os.environ.get(f"TICKFLOW_{option.upper()}"):
                    option_kwargs.update(default=env_value, required=False)
                parser.add_argument(f"--{option.replace('_', '-')}", **option_kwargs)
