WITH trades AS (
    SELECT DISTINCT seq, symbol, trade_ms, price * volume AS value, received_at
    FROM trade_log
    WHERE symbol IS NOT NULL AND isfinite(price) AND isfinite(volume)
      AND trade_ms BETWEEN 0 AND 253402300799999
)
SELECT seq, symbol, trade_ms, count(*) OVER span AS trade_count,
       avg(value) OVER span AS price_volume_multiply
FROM trades
WINDOW span AS (PARTITION BY symbol ORDER BY trade_ms RANGE BETWEEN 14999 PRECEDING AND CURRENT ROW)
