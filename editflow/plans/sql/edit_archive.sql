-- include: _decoded_topic.sql
SELECT "partition", "offset", server_name, title, bot, "user", "timestamp",
       CASE WHEN bot THEN 'Bot' ELSE 'Human' END AS edit_type,
       to_timestamp(0) + to_milliseconds("timestamp") AS event_time
FROM d
