WITH sizes AS (
    SELECT DISTINCT partition_id, msg_offset, produced_at, coalesce(octet_length(payload), 0) AS size
    FROM topic_records
), judged AS (
    SELECT *, produced_at >= max(produced_at) OVER () - INTERVAL 24 HOUR
              AND sum(size) OVER (PARTITION BY partition_id ORDER BY msg_offset DESC) <= 1073741824 AS may_lead
    FROM sizes
), starts AS (
    SELECT partition_id, coalesce(min(msg_offset) FILTER (may_lead), max(msg_offset) + 1) AS start_offset
    FROM judged GROUP BY ALL
)
SELECT partition_id, start_offset,
       count(*) FILTER (msg_offset < start_offset) AS expired_records,
       coalesce(sum(size) FILTER (msg_offset < start_offset), 0)::BIGINT AS expired_bytes,
       count(*) FILTER (msg_offset >= start_offset) AS kept_records,
       coalesce(sum(size) FILTER (msg_offset >= start_offset), 0)::BIGINT AS kept_bytes,
       min(produced_at) FILTER (msg_offset >= start_offset) AS oldest_kept_at
FROM sizes JOIN starts USING (partition_id)
GROUP BY partition_id, start_offset
