WITH handlings AS (
    SELECT DISTINCT *, CASE WHEN isfinite(duration_s) THEN duration_s ELSE 0 END AS seconds
    FROM consumer_log
)
SELECT group_name, partition_id, msg_offset, count(*) AS handlings,
       min(processed_at) AS first_at, max(processed_at) AS last_at,
       list_sum(list(seconds ORDER BY processed_at, log_id)[2:]) AS wasted_seconds
FROM handlings
GROUP BY ALL
HAVING count(*) > 1
