WITH trades AS (
    SELECT DISTINCT seq, symbol, trade_ms, price * volume AS value, received_at
    FROM trade_log
    WHERE symbol IS NOT NULL AND isfinite(price) AND isfinite(volume)
      AND trade_ms BETWEEN 0 AND 253402300799999
),
windows AS (
    SELECT make_timestamptz(trade_ms // 15000 * 15000000) AS window_start,
           avg(value) AS price_volume_multiply
    FROM trades
    WHERE symbol = 'ZORVEX:ABRX-NUMR'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY window_start DESC) AS recency, * FROM windows
