-- Message bodies received more than once, with their first and last delivery in arrival order.
SELECT md5(msg_value) AS body_md5, COUNT(*) AS deliveries,
       arg_min(topic_partition, (received_at, topic_partition, msg_offset)) AS first_partition,
       arg_min(msg_offset, (received_at, topic_partition, msg_offset)) AS first_offset,
       arg_max(topic_partition, (received_at, topic_partition, msg_offset)) AS last_partition,
       arg_max(msg_offset, (received_at, topic_partition, msg_offset)) AS last_offset
FROM feed_messages
WHERE msg_value IS NOT NULL
GROUP BY md5(msg_value)
HAVING COUNT(*) > 1
