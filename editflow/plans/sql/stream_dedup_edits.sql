SELECT value, min("timestamp") AS first_time FROM topic_records WHERE octet_length(value) > 0 GROUP BY value
