SELECT partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing_count,
       lag(produced_at) OVER in_order AS before_at, produced_at AS after_at
FROM topic_records
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
