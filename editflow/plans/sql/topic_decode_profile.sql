WITH r0 AS (SELECT value, try(decode(value)) AS txt FROM topic_records),
r AS (SELECT value, txt, CASE WHEN json_valid(txt) THEN txt END AS j FROM r0),
o AS (SELECT value,
             CASE WHEN value IS NULL THEN 'null_value'
                  WHEN octet_length(value) = 0 THEN 'empty'
                  WHEN j IS NULL THEN 'unparseable'
                  WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
                  WHEN json_type(j, '$.bot') IS NULL THEN 'bot_absent'
                  WHEN json_type(j, '$.bot') = 'NULL' THEN 'bot_null'
                  WHEN json_type(j, '$.bot') = 'BOOLEAN' THEN
                       CASE WHEN CAST(json_extract(j, '$.bot') AS BOOLEAN) THEN 'bot_true' ELSE 'bot_false' END
                  ELSE 'bot_other_type' END AS outcome
      FROM r)
SELECT outcome, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT value) + CASE WHEN count(*) FILTER (WHERE value IS NULL) > 0 THEN 1 ELSE 0 END AS BIGINT) AS distinct_values
FROM o GROUP BY outcome
