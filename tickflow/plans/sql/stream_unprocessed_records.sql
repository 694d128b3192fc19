SELECT DISTINCT partition_id, msg_offset, produced_at
FROM topic_records r
WHERE NOT EXISTS (
    FROM consumer_log l
    WHERE group_name = 'audit' AND l.partition_id = r.partition_id AND l.msg_offset = r.msg_offset
      AND abs(epoch_us(processed_at) - epoch_us(produced_at)) <= 60000000
)
