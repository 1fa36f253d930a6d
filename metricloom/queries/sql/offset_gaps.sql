SELECT server_id, topic, partition_no, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER w - 1 AS n_missing,
       make_timestamp(epoch_us(lag(broker_ts) OVER w)) AS before_ts, make_timestamp(epoch_us(broker_ts)) AS after_ts
FROM snapshot_messages WINDOW w AS (PARTITION BY server_id, topic, partition_no ORDER BY msg_offset)
QUALIFY n_missing > 0
