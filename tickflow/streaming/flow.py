"""End-to-end pipeline in a single application: table setup, producer and processor."""

from functools import partial

from pyspark.sql import SparkSession

from tickflow.settings import require_settings
from tickflow.sources.frames import FrameSource
from tickflow.sources.topics import Topic
from tickflow.streaming.processor import start_ingest
from tickflow.streaming.producer import start_producer
from tickflow.streaming.runner import Progress, run_stages
from tickflow.tables.market import Market


def run_flow(
    spark: SparkSession,
    source: FrameSource,
    topic: Topic,
    market: Market,
    quarantine: str,
    progress: Progress,
    *,
    schema_path: str | None = None,
    subscriptions: str | None = None,
) -> None:
    """Publish frames to the topic and ingest them into the trades table. Each stage has its own checkpoint.

    The stages run concurrently if a trigger interval is set, and sequentially otherwise.
    """
    require_settings(market=market, quarantine=quarantine, progress=progress)
    market.set_up(spark)
    producer_args = (source, topic, f"{quarantine}/frames", progress.of("producer"))
    processor_args = (
        topic,
        market.trades,
        f"{quarantine}/records",
        progress.of("processor"),
    )
    run_stages(
        progress,
        partial(start_producer, spark, *producer_args, schema_path=schema_path),
        partial(
            start_ingest,
            spark,
            *processor_args,
            schema_path=schema_path,
            subscriptions=subscriptions,
        ),
    )
