SELECT produced_at::DATE AS produced_date, partition_id, count(*) AS record_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (payload IS NULL) AS null_payloads
FROM (SELECT DISTINCT * FROM topic_records)
GROUP BY ALL
