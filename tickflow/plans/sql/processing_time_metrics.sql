WITH handlings AS (
    SELECT DISTINCT *, CASE WHEN isfinite(duration_s) THEN duration_s ELSE 0 END AS seconds
    FROM consumer_log
),
totals AS (
    SELECT grouping(group_name) = 1 AS is_total, coalesce(group_name, '*') AS name, count(*) AS handled,
           max(processed_at) AS last_processed, coalesce(sum(seconds), 0) AS processing_time
    FROM handlings
    GROUP BY ROLLUP (group_name)
)
SELECT is_total, name AS group_name, handled, last_processed, processing_time,
       processing_time / greatest(1, handled) AS mean_seconds, printf('%.3fs', mean_seconds) AS mean_text
FROM totals
