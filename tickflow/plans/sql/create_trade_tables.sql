WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM stored_trades) ON COLUMNS(*)
    INTO NAME column_name VALUE filled_rows
),
listed AS (
    SELECT 'trades' AS table_name, * FROM filled
    UNION ALL
    SELECT 'running_averages_15_sec',
           unnest(['uuid', 'symbol', 'price_volume_multiply', 'ingest_timestamp']), 0
)
SELECT table_name, column_name,
       CASE WHEN column_name LIKE '%timestamp' THEN 'timestamp'
            WHEN column_name IN ('uuid', 'symbol', 'trade_conditions') THEN 'string'
            ELSE 'double' END AS data_type,
       filled_rows
FROM listed
