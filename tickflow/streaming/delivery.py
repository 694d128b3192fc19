"""Stream a topic's trades and their 15-second averages to an external store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.averages import compute_window_sums
from tickflow.operators.envelopes import decode_records, extract_topic_trades
from tickflow.sources.topics import Topic
from tickflow.streaming import state
from tickflow.streaming.aggregates import add_to_averages
from tickflow.streaming.processor import to_trade_rows
from tickflow.streaming.runner import Progress, cached
from tickflow.tables.connector import ExternalStore
from tickflow.tables.market import AVERAGES, TRADES, Precedence, averages_table


def start_delivery(
    spark: SparkSession, topic: Topic, store: ExternalStore, progress: Progress
) -> StreamingQuery:
    """Write each batch's trades and updated averages to the external store.

    The store has no columns for a window's count and sum, so those are kept in the checkpoint directory.
    An average's ``ingest_timestamp`` is its window start, so a correction overwrites the previous row.
    """
    window_state = averages_table(f"{progress.checkpoint}/windows")

    def process_batch(records: DataFrame, batch_id: int) -> None:
        with cached(extract_topic_trades(decode_records(records))) as trades:
            store.write(TRADES, to_trade_rows(trades, Precedence.STREAMED), batch_id)
            add_to_averages(window_state, compute_window_sums(trades), batch_id)
            updated_averages = window_state.lookup(compute_window_sums(trades))
            store.write(
                AVERAGES,
                updated_averages.withColumn("ingest_timestamp", col("window_start")),
                batch_id,
            )

    return state.start_deduplicated_query(
        topic.stream(spark, progress.checkpoint),
        state.TOPIC_RECORD_KEY,
        process_batch,
        progress,
    )
