WITH trades AS (
    SELECT DISTINCT seq, symbol, volume, trade_ms
    FROM trade_log
    WHERE symbol IS NOT NULL AND trade_ms BETWEEN 0 AND 253402300799999
),
gaps AS (
    SELECT *, trade_ms - lag(trade_ms) OVER (PARTITION BY symbol ORDER BY trade_ms) AS gap FROM trades
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 15000) OVER (PARTITION BY symbol ORDER BY trade_ms) AS burst
    FROM gaps
)
SELECT symbol, make_timestamptz(min(trade_ms) * 1000) AS first_trade_at,
       make_timestamptz(max(trade_ms) * 1000) AS last_trade_at, count(*) AS trade_count,
       coalesce(sum(volume) FILTER (isfinite(volume) AND volume > 0), 0) AS total_volume
FROM numbered
GROUP BY symbol, burst
