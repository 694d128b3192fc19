WITH trades AS (
    SELECT DISTINCT seq, symbol, trade_ms
    FROM trade_log
    WHERE symbol IS NOT NULL AND trade_ms BETWEEN 0 AND 253402300799999
)
SELECT *, max(trade_ms) OVER earlier AS newest_seen_ms, newest_seen_ms - trade_ms AS behind_ms
FROM trades
WINDOW earlier AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_ms > 15000
