SELECT symbol, trade_timestamp, price,
       row_number() OVER (same_hour ORDER BY trade_timestamp) = 1 AS is_first,
       row_number() OVER (same_hour ORDER BY trade_timestamp DESC) = 1 AS is_last,
       row_number() OVER (same_hour ORDER BY price, trade_timestamp) = 1 AS is_low,
       row_number() OVER (same_hour ORDER BY price DESC, trade_timestamp) = 1 AS is_high
FROM stored_trades
WHERE isfinite(price) AND price > 0
WINDOW same_hour AS (PARTITION BY symbol, date_trunc('hour', trade_timestamp))
QUALIFY is_first OR is_last OR is_low OR is_high
