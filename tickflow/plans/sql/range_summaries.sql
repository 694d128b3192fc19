WITH trades AS (
    SELECT * FROM stored_trades WHERE isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
)
SELECT lookup_id, count(price) AS trade_count, coalesce(sum(volume), 0) AS total_volume,
       min(price) AS low_price, max(price) AS high_price
FROM trade_lookups l
LEFT JOIN trades t
    ON l.symbol = t.symbol
    AND trade_timestamp >= coalesce(from_time, '-infinity')
    AND trade_timestamp < coalesce(to_time, 'infinity')
WHERE kind = 'time_range'
GROUP BY ALL
