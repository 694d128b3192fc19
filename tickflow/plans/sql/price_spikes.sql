SELECT symbol, trade_timestamp, price, median(price) OVER around AS median_price,
       price / median_price - 1 AS deviation
FROM stored_trades
WHERE isfinite(price) AND price > 0
WINDOW around AS (
    PARTITION BY symbol ORDER BY trade_timestamp ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING
)
QUALIFY count(*) OVER around >= 5 AND abs(deviation) > 0.05
