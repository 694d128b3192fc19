WITH hours AS (
    SELECT date_trunc('hour', trade_timestamp) AS hour_start, symbol,
           arg_min(price, trade_timestamp) AS open_price, arg_max(price, trade_timestamp) AS close_price,
           close_price / open_price - 1 AS price_change
    FROM stored_trades
    WHERE isfinite(price) AND price > 0
    GROUP BY hour_start, symbol
    HAVING count(*) >= 2
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY abs(price_change) DESC, symbol)::INT
           AS mover_rank,
       symbol, open_price, close_price, price_change
FROM hours
QUALIFY mover_rank <= 5
