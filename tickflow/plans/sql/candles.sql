WITH trades AS (
    SELECT *, unnest([60, 300, 3600, 86400]) AS width_seconds
    FROM stored_trades
    WHERE isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
)
SELECT symbol, width_seconds, time_bucket(to_seconds(width_seconds), trade_timestamp) AS bar_start,
       arg_min(price, trade_timestamp) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, trade_timestamp) AS close_price,
       count(*) AS trade_count, sum(volume) AS total_volume, sum(price * volume) / sum(volume) AS vwap
FROM trades
GROUP BY ALL
