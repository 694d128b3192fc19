SELECT DISTINCT seq, symbol, price, volume, trade_ms, conditions, received_at FROM trade_log
