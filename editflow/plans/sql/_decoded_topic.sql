WITH raw AS (SELECT *, try(decode(value)) AS txt FROM topic_records),
v AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS j FROM raw),
v2 AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM v),
d AS (SELECT "partition", "offset", "timestamp" AS broker_time, value,
             CASE WHEN ok AND json_type(j, '$.server_name') = 'VARCHAR' THEN json_extract_string(j, '$.server_name') END AS server_name,
             CASE WHEN ok AND json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
             CASE WHEN ok AND json_type(j, '$.bot') = 'BOOLEAN' THEN CAST(json_extract(j, '$.bot') AS BOOLEAN) END AS bot,
             CASE WHEN ok AND json_type(j, '$.user') = 'VARCHAR' THEN json_extract_string(j, '$.user') END AS "user",
             CASE WHEN ok AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS "timestamp"
      FROM v2)
