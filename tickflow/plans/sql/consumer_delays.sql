WITH handled AS (
    SELECT group_name, date_trunc('hour', produced_at) AS hour_start, partition_id, msg_offset,
           min(date_diff('millisecond', produced_at::TIMESTAMP, processed_at::TIMESTAMP)) AS delay
    FROM consumer_log JOIN topic_records USING (partition_id, msg_offset)
    GROUP BY ALL
),
hours AS (
    SELECT group_name, hour_start, count(*) AS record_count, count(*) FILTER (delay < 0) AS negative_count,
           list_sort(list(delay)) AS delays
    FROM handled
    GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       delays[(50 * record_count + 99) // 100] AS p50_ms,
       delays[(95 * record_count + 99) // 100] AS p95_ms,
       delays[(99 * record_count + 99) // 100] AS p99_ms,
       delays[record_count] AS max_ms
FROM hours
