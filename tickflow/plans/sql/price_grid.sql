WITH trades AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, trade_timestamp) AS slot_start
    FROM stored_trades
    WHERE isfinite(price) AND price > 0
),
slots AS (
    SELECT symbol,
           unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 5 MINUTE)) AS slot_start
    FROM trades
    GROUP BY symbol, trade_timestamp::DATE
),
counted AS (
    SELECT symbol, slot_start, count(uuid) AS trade_count
    FROM slots LEFT JOIN trades USING (symbol, slot_start)
    GROUP BY ALL
)
SELECT c.*, t.price, t.trade_timestamp AS price_at
FROM counted c
ASOF JOIN trades t ON c.symbol = t.symbol AND c.slot_start + INTERVAL 5 MINUTE > t.trade_timestamp
