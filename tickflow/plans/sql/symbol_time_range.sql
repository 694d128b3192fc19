SELECT row_number() OVER (ORDER BY trade_timestamp DESC) AS recency,
       uuid, trade_timestamp, price, volume, trade_conditions
FROM stored_trades
WHERE symbol = 'ZORVEX:ABRX-NUMR'
  AND trade_timestamp >= '2025-03-03 12:00:00+00' AND trade_timestamp < '2025-03-05 00:00:00+00'
