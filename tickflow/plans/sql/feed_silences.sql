SELECT connection_id,
       lag(received_at) OVER (PARTITION BY connection_id ORDER BY received_at, frame_id) AS silent_from,
       received_at AS silent_to,
       (epoch_us(silent_to) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
       frame_id AS next_frame_id
FROM feed_frames
QUALIFY silent_seconds > 60
