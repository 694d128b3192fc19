WITH quotes AS (
    SELECT base_asset, quote_asset, date_trunc('minute', trade_timestamp) AS minute_start, venue,
           first(price ORDER BY trade_timestamp DESC, symbol) AS price
    FROM stored_trades JOIN instruments USING (symbol)
    WHERE isfinite(price) AND price > 0
    GROUP BY ALL
)
SELECT base_asset, quote_asset, minute_start, count(*)::INT AS venue_count,
       first(venue ORDER BY price, venue) AS low_venue, min(price) AS low_price,
       first(venue ORDER BY price DESC, venue) AS high_venue, max(price) AS high_price,
       (max(price) - min(price)) / min(price) * 10000 AS spread_bps
FROM quotes
GROUP BY ALL
HAVING count(*) >= 2
