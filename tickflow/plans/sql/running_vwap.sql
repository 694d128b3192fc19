SELECT symbol, trade_timestamp, price, sum(volume) OVER so_far AS day_volume,
       sum(price * volume) OVER so_far / day_volume AS vwap
FROM stored_trades
WHERE isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
WINDOW so_far AS (PARTITION BY symbol, trade_timestamp::DATE ORDER BY trade_timestamp)
