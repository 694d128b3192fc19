SELECT DISTINCT seq, symbol, price, volume, trade_ms
FROM trade_log
WHERE symbol IN (SELECT symbol FROM subscriptions WHERE origin = 'startup')
