WITH trades AS (
    SELECT DISTINCT seq, symbol, trade_ms, price * volume AS value, received_at
    FROM trade_log
    WHERE symbol IS NOT NULL AND isfinite(price) AND isfinite(volume)
      AND trade_ms BETWEEN 0 AND 253402300799999
),
placed AS (SELECT *, trade_ms // 5000 * 5000 - unnest([0, 5000, 10000]) AS start_ms FROM trades)
SELECT symbol, make_timestamptz(start_ms * 1000) AS window_start,
       make_timestamptz((start_ms + 15000) * 1000) AS window_end,
       count(*) AS trade_count, avg(value) AS price_volume_multiply
FROM placed
GROUP BY ALL
