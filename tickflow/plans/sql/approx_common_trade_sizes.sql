WITH sizes AS (
    SELECT symbol, volume, count(DISTINCT seq) AS trades
    FROM trade_log
    WHERE symbol IS NOT NULL AND isfinite(volume) AND volume > 0
    GROUP BY ALL
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trades DESC, volume)::INT AS size_rank,
       sum(trades) OVER (PARTITION BY symbol)::BIGINT AS trade_count, volume, trades AS estimated_count
FROM sizes
QUALIFY size_rank <= 5
