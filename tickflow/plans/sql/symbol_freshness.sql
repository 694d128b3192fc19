WITH since AS (
    SELECT symbol, min(subscribed_at) AS subscribed_since
    FROM subscriptions
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT symbol, subscribed_since, count(uuid) AS trade_count, max(trade_timestamp) AS last_trade_at,
       CASE WHEN trade_count = 0 THEN 'never'
            WHEN last_trade_at + INTERVAL 1 HOUR < (SELECT max(ingest_timestamp) FROM stored_trades)
            THEN 'stale'
            ELSE 'live' END AS status
FROM since LEFT JOIN stored_trades USING (symbol)
GROUP BY symbol, subscribed_since
