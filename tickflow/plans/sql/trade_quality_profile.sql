WITH trades AS (
    SELECT *, CASE WHEN trade_ms BETWEEN 0 AND 253402300799999 THEN trade_ms * 1000 END AS trade_us,
           count(*) AS copies
    FROM trade_log
    GROUP BY ALL
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS trade_count,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (symbol IS NULL) AS null_symbol,
       count(symbol) FILTER (symbol NOT IN (SELECT symbol FROM instruments)) AS unlisted_symbol,
       count(*) FILTER ((isfinite(price) AND price > 0) IS NOT TRUE) AS bad_price,
       count(*) FILTER ((isfinite(volume) AND volume > 0) IS NOT TRUE) AS bad_volume,
       count(*) FILTER (trade_us IS NULL) AS bad_time,
       count(*) FILTER (trade_us > epoch_us(received_at)) AS future_time,
       count(*) FILTER (trade_us < epoch_us(received_at) - 86400000000) AS stale_time
FROM trades
GROUP BY hour_start
