-- include: _decoded_topic.sql
SELECT "partition", "offset", "timestamp" AS event_seconds, broker_time,
       epoch_us(broker_time) // 1000 - "timestamp" * 1000 AS lag_ms
FROM d WHERE "timestamp" IS NOT NULL AND epoch_us(broker_time) // 1000 - "timestamp" * 1000 > 600000
