SELECT topic, "partition", to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS minute,
       CAST(count(*) AS BIGINT) AS records, CAST(coalesce(sum(coalesce(octet_length(value), 0)), 0) AS BIGINT) AS value_bytes,
       CAST(count(*) FILTER (WHERE coalesce(octet_length(value), 0) = 0) AS BIGINT) AS bad_values
FROM topic_records GROUP BY 1, 2, 3
