SELECT symbol, seq, make_timestamptz(trade_ms * 1000) AS last_trade_at,
       price AS last_price, volume AS last_volume,
       min(price) OVER same_symbol AS low_price, max(price) OVER same_symbol AS high_price
FROM trade_log
WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND trade_ms BETWEEN 0 AND 253402300799999
WINDOW same_symbol AS (PARTITION BY symbol)
QUALIFY row_number() OVER (same_symbol ORDER BY trade_ms DESC, seq DESC) = 1
