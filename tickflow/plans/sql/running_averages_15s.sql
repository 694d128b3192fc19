WITH trades AS (
    SELECT DISTINCT seq, symbol, trade_ms, price * volume AS value, received_at
    FROM trade_log
    WHERE symbol IS NOT NULL AND isfinite(price) AND isfinite(volume)
      AND trade_ms BETWEEN 0 AND 253402300799999
)
SELECT symbol,
       make_timestamptz(trade_ms // 15000 * 15000000) AS window_start,
       make_timestamptz((trade_ms // 15000 + 1) * 15000000) AS window_end,
       count(*) AS trade_count, avg(value) AS price_volume_multiply
FROM trades
GROUP BY ALL
