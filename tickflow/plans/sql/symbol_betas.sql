WITH closes AS (
    SELECT symbol, date_trunc('hour', trade_timestamp) AS hour_start,
           arg_max(price, trade_timestamp) AS close_price
    FROM stored_trades
    WHERE isfinite(price) AND price > 0
    GROUP BY ALL
),
returns AS (
    SELECT c.symbol, c.hour_start, ln(c.close_price / p.close_price) AS move
    FROM closes c JOIN closes p ON c.symbol = p.symbol AND c.hour_start = p.hour_start + INTERVAL 1 HOUR
)
SELECT y.symbol, count(*) AS shared_hours, regr_slope(y.move, x.move) AS beta,
       regr_intercept(y.move, x.move) AS alpha,
       CASE WHEN min(y.move) < max(y.move) THEN regr_r2(y.move, x.move) END AS r_squared
FROM returns y JOIN returns x USING (hour_start)
WHERE x.symbol = 'ZORVEX:ABRX-NUMR' AND y.symbol <> x.symbol
GROUP BY ALL
HAVING count(*) >= 3 AND min(x.move) < max(x.move)
