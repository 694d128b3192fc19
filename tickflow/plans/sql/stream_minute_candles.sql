WITH trades AS (
    SELECT DISTINCT seq, symbol, price, volume, trade_ms
    FROM trade_log
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
      AND trade_ms BETWEEN 0 AND 253402300799999
)
SELECT symbol, make_timestamptz(trade_ms // 60000 * 60000000) AS bar_start,
       first(price ORDER BY trade_ms, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY trade_ms, seq) AS close_price,
       count(*) AS trade_count, sum(volume) AS total_volume
FROM trades
GROUP BY ALL
