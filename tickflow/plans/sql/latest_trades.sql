SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp DESC)::INT AS recency,
       uuid, trade_timestamp, price, volume, trade_conditions
FROM stored_trades
QUALIFY recency <= 10
