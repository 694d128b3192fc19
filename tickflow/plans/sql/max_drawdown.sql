WITH peaked AS (
    SELECT symbol, trade_timestamp, price,
           max(price) OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS peak
    FROM stored_trades
    WHERE isfinite(price) AND price > 0
),
troughs AS (
    SELECT *, 1 - price / peak AS drawdown
    FROM peaked
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_timestamp) = 1
)
SELECT symbol, drawdown,
       (SELECT min(trade_timestamp) FROM peaked WHERE symbol = t.symbol AND price = t.peak) AS peak_at,
       peak AS peak_price, trade_timestamp AS trough_at, price AS trough_price
FROM troughs t
