SELECT lookup_id, t.uuid IS NOT NULL AS found, t.symbol, trade_timestamp, price, volume
FROM trade_lookups l
LEFT JOIN stored_trades t
    ON t.uuid = translate(l.uuid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE kind = 'by_id'
