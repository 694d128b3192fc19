"""Order-dependent streaming queries: price alerts, rate limiting and anomaly scoring.

State holds the few earlier rows still needed for each key. These rows are prepended to each
micro-batch, which then goes through the batch job operators, so hot keys are also split within a batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, isnotnull, lit, max_by, posexplode, sort_array
from pyspark.sql.streaming import StreamingQuery

from tickflow.models import anomalies
from tickflow.operators import alerts, throttle
from tickflow.streaming import state
from tickflow.streaming.runner import Progress, cached
from tickflow.tables.insert_only import InsertOnlyTable


def alerts_table(location: str) -> InsertOnlyTable:
    """Return the table definition for price alerts."""
    return InsertOnlyTable(
        location=location,
        columns="""
            seq bigint, symbol string, price double, anchor_price double, price_change double,
            received_at timestamp
        """,
        key=("seq",),
        time_column="received_at",
    )


def start_alerts(
    trade_log: DataFrame,
    table: InsertOnlyTable,
    progress: Progress,
    move: alerts.PriceMove = alerts.PriceMove(),
) -> StreamingQuery:
    """Append to an :func:`alerts_table` whenever a price has changed by ``move`` since its last alert."""
    anchors_table = state.state_table(
        f"{progress.checkpoint}/anchors",
        "symbol string, seq bigint, price double",
        ("symbol",),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = _union_with_history(
            state.load(anchors_table, batch_df, batch_id), batch_df
        )
        with cached(
            alerts.find_anchor_trades(combined_df, move, ("is_new", "seq")).filter(
                "is_new"
            )
        ) as anchors_df:
            table.insert_new(anchors_df.filter(isnotnull("anchor_price")))
            latest_df = anchors_df.groupBy("symbol").agg(
                F.max("seq").alias("seq"), max_by("price", "seq").alias("price")
            )
            state.save(anchors_table, latest_df, batch_id)

    trades_df = trade_log.select("seq", "symbol", "price", "received_at")
    return state.start_deduplicated_query(
        trades_df, state.LOGGED_TRADE_KEY, process_batch, progress
    )


def decisions_table(location: str) -> InsertOnlyTable:
    """Return the table definition for admitted and rejected requests."""
    return InsertOnlyTable(
        location=location,
        columns="request_id bigint, client_id bigint, decided_at timestamp, admitted boolean, requested_at timestamp",
        key=("request_id",),
        time_column="requested_at",
    )


def start_throttle(
    requests: DataFrame,
    table: InsertOnlyTable,
    progress: Progress,
    limit: throttle.RateLimit = throttle.RateLimit(),
) -> StreamingQuery:
    """Rate-limit requests in arrival order and append each decision to a :func:`decisions_table`."""
    quotas_table = state.state_table(
        f"{progress.checkpoint}/quotas",
        "client_id bigint, history array<timestamp>",
        ("client_id",),
        null_keys=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = posexplode(sort_array("history")).alias("request_id", "requested_at")
        combined_df = _union_with_history(
            state.load(quotas_table, batch_df, batch_id).select("client_id", history),
            batch_df,
        )
        with cached(
            throttle.throttle_on_arrival(combined_df, limit, ("is_new", "request_id"))
        ) as decisions_df:
            table.insert_new(decisions_df.filter("is_new"))
            state.save(
                quotas_table,
                throttle.compact_quota_history(decisions_df, limit),
                batch_id,
            )

    return state.start_deduplicated_query(
        requests.drop("endpoint"), state.API_REQUEST_KEY, process_batch, progress
    )


def scores_table(location: str) -> InsertOnlyTable:
    """Return the table definition for anomaly scores."""
    return InsertOnlyTable(
        location=location,
        columns="""
            seq bigint, symbol string, move_z double, size_z double, pace_z double,
            anomaly_score double, is_anomaly boolean, reason string, received_at timestamp
        """,
        key=("seq",),
        time_column="received_at",
    )


def start_anomaly_scores(
    trade_log: DataFrame, table: InsertOnlyTable, progress: Progress, profiles: str
) -> StreamingQuery:
    """Score each trade against the profiles stored at ``profiles`` and append to a :func:`scores_table`."""
    state_schema = "symbol string, recent array<struct<seq: bigint, price: double, volume: double, trade_ms: bigint>>"
    history_table = state.state_table(
        f"{progress.checkpoint}/last_trades", state_schema, ("symbol",)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = _union_with_history(
            state.load(history_table, batch_df, batch_id).select(
                "symbol", inline("recent")
            ),
            batch_df,
        )
        scores_df = anomalies.score(
            combined_df,
            anomalies.load_profiles(combined_df.sparkSession, profiles),
            ("is_new", "seq"),
        )
        table.insert_new(scores_df.filter("is_new"), times=batch_df)
        state.save(
            history_table,
            anomalies.get_recent_trades(combined_df, ("is_new", "seq")),
            batch_id,
        )

    return state.start_deduplicated_query(
        trade_log.drop("conditions"), state.LOGGED_TRADE_KEY, process_batch, progress
    )


def _union_with_history(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Union a batch with state rows from earlier batches, flagging the batch's rows with ``is_new``."""
    new_df = batch_df.withColumn("is_new", lit(True))
    return new_df.unionByName(
        history_df.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
