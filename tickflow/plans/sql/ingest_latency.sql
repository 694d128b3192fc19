WITH hours AS (
    SELECT date_trunc('hour', ingest_timestamp) AS hour_start, count(*) AS trade_count,
           list_sort(list(date_diff('millisecond', trade_timestamp::TIMESTAMP, ingest_timestamp::TIMESTAMP)))
               AS delays
    FROM stored_trades
    GROUP BY ALL
)
SELECT hour_start, trade_count, len(list_filter(delays, lambda delay: delay < 0)) AS negative_count,
       delays[(50 * trade_count + 99) // 100] AS p50_ms,
       delays[(95 * trade_count + 99) // 100] AS p95_ms,
       delays[(99 * trade_count + 99) // 100] AS p99_ms,
       delays[trade_count] AS max_ms
FROM hours
