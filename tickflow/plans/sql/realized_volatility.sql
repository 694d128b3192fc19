WITH closes AS (
    SELECT symbol, date_trunc('minute', trade_timestamp) AS minute_start,
           arg_max(price, trade_timestamp) AS close_price
    FROM stored_trades
    WHERE isfinite(price) AND price > 0
    GROUP BY ALL
),
returns AS (
    SELECT symbol, minute_start::DATE AS trade_date, ln(close_price / lag(close_price) OVER same_day) AS move
    FROM closes
    WINDOW same_day AS (PARTITION BY symbol, minute_start::DATE ORDER BY minute_start)
)
SELECT symbol, trade_date, count(move) AS return_count, sqrt(sum(move * move)) AS volatility,
       max(abs(move)) AS largest_move
FROM returns
GROUP BY ALL
