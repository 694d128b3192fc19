SELECT symbol, make_timestamptz(trade_ms * 1000) AS trade_timestamp, seq, price, volume, conditions,
       count(DISTINCT seq) OVER same_key AS writes
FROM trade_log
WHERE symbol IS NOT NULL AND trade_ms BETWEEN 0 AND 253402300799999
WINDOW same_key AS (PARTITION BY symbol, trade_ms)
QUALIFY row_number() OVER (same_key ORDER BY seq DESC) = 1
