WITH trades AS (
    SELECT DISTINCT seq, symbol, price, volume, trade_ms::HUGEINT AS raw, received_at FROM trade_log
), read AS (
    SELECT seq, price, volume, exact.symbol IS NULL AS respelled,
           coalesce(exact.symbol, tidy.symbol) AS listed_symbol, coalesce(exact.venue, tidy.venue) AS venue,
           [raw, raw * 1000, raw // 1000 - (raw % 1000 < 0)::INT, raw // 1000000 - (raw % 1000000 < 0)::INT] AS readings,
           list_position([abs(ms * 1000 - epoch_us(received_at)) <= 604800000000 FOR ms IN readings], true) AS unit
    FROM trades
    LEFT JOIN instruments exact ON exact.symbol = trades.symbol
    LEFT JOIN instruments tidy
        ON tidy.symbol = translate(trim(trades.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
)
SELECT seq, listed_symbol, venue, make_timestamptz(readings[unit]::BIGINT * 1000) AS trade_timestamp, price, volume,
       CASE WHEN listed_symbol IS NULL THEN 'unknown_symbol'
            WHEN unit IS NULL THEN 'bad_time'
            WHEN (isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0) IS NOT TRUE THEN 'bad_value'
            WHEN respelled OR unit > 1 THEN 'mended'
            ELSE 'clean' END AS outcome
FROM read
