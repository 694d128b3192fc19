"""Producer that publishes captured feed frames as Avro payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.frames import (
    get_accepted_frames,
    to_messages,
    validate_frames,
    get_rejected_frames,
)
from tickflow.schemas.avro_schema import load_schema
from tickflow.settings import require_settings
from tickflow.sources.frames import FrameSource
from tickflow.sources.topics import FolderTopic, Topic
from tickflow.streaming.runner import Progress, RetryPolicy, cached, for_each_batch
from tickflow.streaming.state import FEED_FRAME_KEY, with_deduplication
from tickflow.tables.quarantine import rejected_frames_table


def start_producer(
    spark: SparkSession,
    source: FrameSource,
    topic: Topic,
    quarantine: str,
    progress: Progress,
    *,
    schema_path: str | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Publish frames that pass schema validation and quarantine the rest with a rejection reason.

    If publishing exhausts its retries, the query fails before the batch is committed, so no frames are lost.
    """
    require_settings(
        source=source, topic=topic, quarantine=quarantine, progress=progress
    )
    schema = load_schema(schema_path)
    quarantine_table = rejected_frames_table(quarantine)
    topic.create(spark)

    def publish_batch(frames: DataFrame, _batch_id: int) -> None:
        with cached(validate_frames(frames, schema)) as validated:
            messages = to_messages(get_accepted_frames(validated, schema), schema)
            retries.run(lambda: topic.publish(messages))
            retries.run(
                lambda: quarantine_table.insert_new(
                    get_rejected_frames(validated, schema)
                )
            )

    # Unlike a FolderTopic, Kafka does not deduplicate frames that an earlier batch already published.
    handler = (
        publish_batch
        if isinstance(topic, FolderTopic)
        else with_deduplication(FEED_FRAME_KEY, publish_batch, progress)
    )
    return for_each_batch(
        source.stream(spark),
        lambda batch, batch_id: handler(source.frames(batch), batch_id),
        progress,
    )
