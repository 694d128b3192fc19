WITH trades AS (SELECT * FROM stored_trades WHERE isfinite(price) AND price > 0)
SELECT lookup_id, t.uuid, t.trade_timestamp, t.price
FROM trade_lookups l
ASOF LEFT JOIN trades t ON l.symbol = t.symbol AND l.to_time >= t.trade_timestamp
WHERE kind = 'as_of'
