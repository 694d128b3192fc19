"""Streaming aggregations that maintain the averages, bars, bursts and ticker tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.numbers import is_positive
from tickflow.functions.times import HOUR, MINUTE, add_seconds
from tickflow.operators import averages, bars, bursts
from tickflow.operators.envelopes import decode_records, extract_topic_trades
from tickflow.operators.trades import filter_keyed_trades
from tickflow.schemas.avro_schema import load_schema
from tickflow.sources.topics import Topic
from tickflow.streaming import state
from tickflow.streaming.runner import BatchHandler, Progress, cached, for_each_update
from tickflow.tables.keyed import KeyedTable


def start_topic_averages(
    spark: SparkSession,
    topic: Topic,
    table: KeyedTable,
    progress: Progress,
    *,
    schema_path: str | None = None,
) -> StreamingQuery:
    """Maintain 15-second averages of a topic's trades, including arbitrarily late trades."""
    schema = load_schema(schema_path)
    state.claim_table(spark, table, progress)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        window_sums = averages.compute_window_sums(
            extract_topic_trades(decode_records(records, schema))
        )
        add_to_averages(table, window_sums, batch_id)

    return state.start_deduplicated_query(
        topic.stream(spark, progress.checkpoint),
        state.TOPIC_RECORD_KEY,
        process_batch,
        progress,
    )


def start_sliding_averages(
    trade_log: DataFrame, table: KeyedTable, progress: Progress, slide_seconds: int = 5
) -> StreamingQuery:
    """Maintain averages over 15-second windows sliding by ``slide_seconds``, including arbitrarily late trades."""

    def process_batch(trades: DataFrame, batch_id: int) -> None:
        add_to_averages(
            table,
            averages.compute_window_sums(trades, slide_seconds=slide_seconds),
            batch_id,
        )

    return _for_each_new_trade(trade_log, table, process_batch, progress)


def start_timely_averages(
    trade_log: DataFrame,
    table: KeyedTable,
    progress: Progress,
    grace_seconds: int = averages.GRACE_SECONDS,
) -> StreamingQuery:
    """Maintain 15-second averages of on-time trades, keeping roughly one batch of state.

    A window closes ``grace_seconds`` after its end; later trades are left to the repair job. The
    watermark uses arrival time so that a bad trade timestamp cannot advance it. The stream must
    therefore deliver trades in arrival order.
    """
    state.claim_table(trade_log.sparkSession, table, progress)
    on_time_trades = (
        averages.with_lateness(trade_log, grace_seconds)
        .filter("NOT is_late")
        .select("seq", "received_at", "symbol", "trade_ms", "price", "volume")
        .withWatermark("received_at", f"{grace_seconds + 1} seconds")
        .dropDuplicates(["seq", "received_at"])
    )

    def process_batch(trades: DataFrame, batch_id: int) -> None:
        add_to_averages(table, averages.compute_window_sums(trades), batch_id)

    return for_each_update(on_time_trades, process_batch, progress)


def bars_table(location: str) -> KeyedTable:
    """Define the one-minute bars table. ``opened`` and ``closed`` are the first and last trades' sort keys."""
    columns = """
        symbol string, bar_start timestamp, open_price double, high_price double, low_price double,
        close_price double, trade_count bigint, total_volume double, turnover double,
        opened struct<trade_ms: bigint, seq: bigint>, closed struct<trade_ms: bigint, seq: bigint>
    """
    return state.state_table(
        location, columns, ("symbol", "bar_start"), time_column="bar_start"
    )


def start_minute_bars(
    trade_log: DataFrame, table: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Maintain a :func:`bars_table`, updating existing bars when late trades arrive."""

    def process_batch(trades: DataFrame, batch_id: int) -> None:
        partial_bars = bars.build_bars(
            filter_keyed_trades(trades), MINUTE, order=struct("trade_ms", "seq")
        )
        with state.merged_with_stored(
            table, partial_bars, bars.merge_bars, batch_id
        ) as merged:
            state.save(table, merged, batch_id)

    return _for_each_new_trade(trade_log, table, process_batch, progress)


def bursts_table(location: str) -> KeyedTable:
    """Define the bursts table. ``absorbed`` is the tombstone flag for a burst merged into another."""
    columns = """
        symbol string, first_trade_at timestamp, last_trade_at timestamp, trade_count bigint,
        total_volume double, absorbed boolean
    """
    key = ("symbol", "first_trade_at")
    return state.state_table(
        location, columns, key, time_column="first_trade_at", deleted="absorbed"
    )


def start_bursts(
    trade_log: DataFrame,
    table: KeyedTable,
    progress: Progress,
    gap_seconds: int = bursts.GAP_SECONDS,
) -> StreamingQuery:
    """Maintain a :func:`bursts_table`. A late trade can extend a burst or merge two bursts.

    Replaying a batch requires the burst versions that preceded it, so compact the table only after
    the job has stopped cleanly.

    Bursts are partitioned by start time, and each batch scans only the hours around its trades. The rare
    bursts longer than an hour may start outside that range, so they are also tracked in the checkpoint directory.
    """
    columns = "symbol string, first_trade_at timestamp, last_trade_at timestamp"
    long_bursts = state.state_table(
        f"{progress.checkpoint}/long_bursts", columns, table.key
    )
    is_long = col("last_trade_at") > add_seconds("first_trade_at", HOUR)

    def process_batch(trades: DataFrame, batch_id: int) -> None:
        with cached(bursts.build_partial_bursts(trades, gap_seconds)) as partial_bursts:
            long_overlaps = _filter_overlapping_bursts(
                long_bursts.versions(trades.sparkSession), partial_bursts, gap_seconds
            )
            scan_times = long_overlaps.select("first_trade_at").union(
                filter_keyed_trades(trades).select("trade_timestamp")
            )
            candidates = table.scan_near(scan_times, HOUR + gap_seconds).filter(
                col("batch_id") < batch_id
            )
            affected_bursts = table.resolve(
                _filter_overlapping_bursts(candidates, partial_bursts, gap_seconds)
            ).select(*partial_bursts.columns)
            with cached(
                bursts.compute_burst_changes(
                    affected_bursts, partial_bursts, gap_seconds
                )
            ) as changes:
                state.save(table, changes, batch_id)
                state.save(long_bursts, changes.filter(is_long), batch_id)

    return _for_each_new_trade(trade_log, table, process_batch, progress)


def ticker_table(location: str) -> KeyedTable:
    """Define the table of each symbol's latest trade and its low and high prices."""
    columns = """
        symbol string, seq bigint, last_trade_at timestamp, last_price double, last_volume double,
        low_price double, high_price double
    """
    return state.state_table(location, columns, ("symbol",))


def start_ticker(
    trade_log: DataFrame, table: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Maintain a :func:`ticker_table`.

    Min and max are unaffected by duplicates or arrival order, so one state row per symbol is enough.
    """
    state.claim_table(trade_log.sparkSession, table, progress)
    trade_struct = struct(
        col("trade_timestamp").alias("last_trade_at"),
        "seq",
        col("price").alias("last_price"),
        col("volume").alias("last_volume"),
    )
    ticker = (
        filter_keyed_trades(trade_log.filter(is_positive("price")))
        .groupBy("symbol")
        .agg(
            F.max(trade_struct).alias("latest"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .select("symbol", "latest.*", "low_price", "high_price")
    )
    return for_each_update(ticker, partial(state.save, table), progress)


def _for_each_new_trade(
    trade_log: DataFrame, table: KeyedTable, handler: BatchHandler, progress: Progress
) -> StreamingQuery:
    state.claim_table(trade_log.sparkSession, table, progress)
    return state.start_deduplicated_query(
        trade_log.drop("conditions"),
        state.LOGGED_TRADE_KEY,
        lambda trades, batch_id: handler(
            trades.drop("received_at").distinct(), batch_id
        ),
        progress,
    )


def add_to_averages(table: KeyedTable, window_sums: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch's window sums into an averages table. Idempotent across batch replays."""
    with state.merged_with_stored(
        table, window_sums, averages.add_sums, batch_id
    ) as merged:
        state.save(
            table,
            averages.build_average_rows(merged).withColumn("revision", lit(0)),
            batch_id,
        )


def _filter_overlapping_bursts(
    versions: DataFrame, partial_bursts: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return burst versions within ``gap_seconds`` of the time range of their symbol's new partial bursts.

    A burst's end time never decreases, so filtering on it cannot resurrect a superseded version.
    """
    time_ranges = partial_bursts.groupBy("symbol").agg(
        add_seconds(F.min("first_trade_at"), -gap_seconds).alias("span_start"),
        add_seconds(F.max("last_trade_at"), gap_seconds).alias("span_end"),
    )
    overlaps = (col("last_trade_at") >= col("span_start")) & (
        col("first_trade_at") <= col("span_end")
    )
    return versions.join(time_ranges, "symbol").filter(overlaps)
