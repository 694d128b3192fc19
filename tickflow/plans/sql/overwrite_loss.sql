WITH trades AS (
    SELECT DISTINCT seq, symbol, trade_ms,
           CASE WHEN isfinite(volume) AND volume > 0 THEN volume ELSE 0 END AS volume
    FROM trade_log
    WHERE symbol IS NOT NULL AND trade_ms BETWEEN 0 AND 253402300799999
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_ms ORDER BY seq DESC) AS place FROM trades
)
SELECT symbol, make_timestamp(trade_ms * 1000)::DATE AS trade_date, count(*) AS trade_count,
       count(*) FILTER (place > 1) AS lost_trades, sum(volume) AS total_volume,
       coalesce(sum(volume) FILTER (place > 1), 0) AS lost_volume, max(place) AS largest_collision
FROM ranked
GROUP BY ALL
