WITH parsed AS (
    SELECT symbol, volume, count(*) OVER (PARTITION BY symbol) AS symbol_trades,
           CASE WHEN json_valid(trade_conditions) THEN trade_conditions::JSON END AS listed
    FROM stored_trades
),
codes AS (
    SELECT *, unnest(list_distinct(listed ->> '$[*]')) AS code
    FROM parsed
    WHERE list_has_all(['VARCHAR', 'NULL'], json_type(listed, '$[*]'))
)
SELECT symbol, code, count(*) AS trade_count,
       coalesce(sum(volume) FILTER (isfinite(volume) AND volume > 0), 0) AS total_volume,
       count(*) / any_value(symbol_trades) AS trade_share
FROM codes
GROUP BY ALL
