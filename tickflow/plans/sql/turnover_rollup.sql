WITH totals AS (
    SELECT trade_timestamp::DATE AS trade_date, quote_asset,
           CASE grouping(venue, symbol) WHEN 0 THEN 'symbol' WHEN 1 THEN 'venue' ELSE 'all' END AS grain,
           coalesce(symbol, venue, '*') AS member, count(*) AS trade_count, sum(price * volume) AS turnover
    FROM stored_trades JOIN instruments USING (symbol)
    WHERE isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
    GROUP BY trade_date, quote_asset, ROLLUP (venue, symbol)
)
SELECT *, turnover / sum(turnover) FILTER (grain = 'all') OVER same_market AS turnover_share
FROM totals
WINDOW same_market AS (PARTITION BY trade_date, quote_asset)
