WITH trades AS (
    SELECT DISTINCT seq, symbol, trade_ms, price * volume AS value, received_at
    FROM trade_log
    WHERE symbol IS NOT NULL AND isfinite(price) AND isfinite(volume)
      AND trade_ms BETWEEN 0 AND 253402300799999
),
marked AS (
    SELECT *, trade_ms // 15000 * 15000000 AS start_us, epoch_us(received_at) > start_us + 75000000 AS late
    FROM trades
)
SELECT symbol, make_timestamptz(start_us) AS window_start,
       count(*) FILTER (NOT late) AS on_time_trades, count(*) FILTER (late) AS late_trades,
       avg(value) FILTER (NOT late) AS old_average, avg(value) AS new_average
FROM marked
GROUP BY ALL
HAVING bool_or(late)
