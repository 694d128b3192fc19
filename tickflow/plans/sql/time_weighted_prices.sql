WITH held AS (
    SELECT symbol, price, date_trunc('hour', trade_timestamp) AS period_start,
           epoch_us(least(lead(trade_timestamp) OVER in_time, period_start + INTERVAL 1 HOUR))
               - epoch_us(trade_timestamp) AS micros
    FROM stored_trades
    WHERE isfinite(price) AND price > 0
    WINDOW in_time AS (PARTITION BY symbol ORDER BY trade_timestamp)
)
SELECT symbol, period_start, count(*) AS trade_count, sum(micros) / 1e6 AS covered_seconds,
       sum(price * micros) / sum(micros) AS twap
FROM held
GROUP BY ALL
