WITH RECURSIVE closes AS (
    SELECT symbol, date_trunc('hour', trade_timestamp) AS hour_start,
           arg_max(price, trade_timestamp) AS close_price
    FROM stored_trades
    WHERE isfinite(price) AND price > 0
    GROUP BY ALL
),
returns AS (
    SELECT symbol, hour_start,
           ln(close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY hour_start)) AS move
    FROM closes
    QUALIFY move IS NOT NULL
),
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
           CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move)
                THEN corr(a.move, b.move) END AS correlation
    FROM returns a JOIN returns b ON a.hour_start = b.hour_start AND a.symbol < b.symbol
    GROUP BY ALL
),
links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM pairs
    WHERE shared_hours >= 12 AND correlation >= 0.8
),
reachable (symbol, member) AS (
    SELECT symbol, symbol FROM closes
    UNION
    SELECT r.symbol, l.other FROM reachable r JOIN links l ON l.symbol = r.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.symbol = r.symbol) AS link_count
FROM reachable r
GROUP BY symbol
