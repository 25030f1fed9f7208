SELECT value, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT "partition") AS BIGINT) AS partitions,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topic_records WHERE octet_length(value) > 0 GROUP BY value HAVING count(*) >= 2
