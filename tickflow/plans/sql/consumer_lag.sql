WITH records AS (SELECT DISTINCT * FROM topic_records),
commits AS (
    SELECT group_name, partition_id, msg_offset + 1 AS saved_position
    FROM consumer_log
    WHERE did_commit
    QUALIFY row_number() OVER (
        PARTITION BY group_name, partition_id ORDER BY processed_at DESC, log_id DESC
    ) = 1
),
offered AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM consumer_log)) AS group_name FROM records
),
placed AS (
    SELECT *, coalesce(msg_offset >= saved_position, true) AS pending
    FROM offered LEFT JOIN commits USING (group_name, partition_id)
)
SELECT group_name, partition_id, saved_position, max(msg_offset) + 1 AS end_offset,
       greatest(0, max(msg_offset) + 1 - greatest(saved_position, min(msg_offset))) AS offset_lag,
       count(*) FILTER (pending) AS pending_records,
       min(produced_at) FILTER (pending) AS oldest_pending_at,
       count(*) FILTER (
           pending AND produced_at < (SELECT max(produced_at) FROM records) - INTERVAL 24 HOUR
       ) AS overdue_records
FROM placed
GROUP BY group_name, partition_id, saved_position
