WITH bars AS (
    SELECT symbol, min(trade_timestamp) AS opened, arg_min(price, trade_timestamp) AS open_price,
           arg_max(price, trade_timestamp) AS close_price
    FROM stored_trades WHERE isfinite(price) AND price > 0
    GROUP BY symbol, date_trunc('minute', trade_timestamp)
), signals AS (
    SELECT symbol, lead(opened) OVER w AS fill_at, lead(open_price) OVER w AS fill_price,
           arg_max(close_price, opened) OVER (PARTITION BY symbol) AS last_close,
           row_number() OVER w > 20 AND fill_at IS NOT NULL AS counts,
           close_price > max(close_price) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS buys,
           close_price < min(close_price) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS sells
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY opened)
), positions AS (
    SELECT b.symbol, min(b.fill_at) AS entry_at, arg_min(b.fill_price, b.fill_at) AS entry_price,
           s.fill_at AS exit_at, s.fill_price AS exit_price,
           coalesce(s.fill_price, any_value(b.last_close)) / entry_price AS growth
    FROM (FROM signals WHERE counts AND buys) b
    ASOF LEFT JOIN (FROM signals WHERE counts AND sells) s ON b.symbol = s.symbol AND b.fill_at < s.fill_at
    GROUP BY b.symbol, s.fill_at, s.fill_price
)
SELECT *, product(growth) OVER (PARTITION BY symbol ORDER BY entry_at) AS equity FROM positions
