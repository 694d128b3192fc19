WITH since AS (
    SELECT symbol, min(subscribed_at) AS subscribed_since
    FROM subscriptions
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT seq, symbol, price, volume, received_at, subscribed_since
FROM trade_log JOIN since USING (symbol)
WHERE subscribed_since <= received_at
