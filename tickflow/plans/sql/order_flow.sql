WITH steps AS (
    SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY trade_timestamp)), 0) AS step
    FROM stored_trades
    WHERE isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), sided AS (
    SELECT *, last_value(step IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS side FROM steps
)
SELECT symbol, date_trunc('minute', trade_timestamp) AS minute_start,
       count(*) FILTER (side = 1) AS buy_trades, count(*) FILTER (side = -1) AS sell_trades,
       count(*) FILTER (side IS NULL) AS unsided_trades,
       sum(if(side = 1, volume, 0)) AS buy_volume, sum(if(side = -1, volume, 0)) AS sell_volume,
       buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share
FROM sided
GROUP BY 1, 2
