WITH t AS (SELECT capture_id, line_no, received_at, line, try(decode(line)) AS text FROM feed_lines),
f0 AS (SELECT *, CASE WHEN starts_with(text, 'data: ') THEN substring(text, 7)
                     WHEN starts_with(text, '{"$schema":') THEN text END AS frame FROM t),
f AS (SELECT *, CASE WHEN json_valid(frame) THEN frame END AS vframe FROM f0),
c AS (SELECT *,
             CASE WHEN text IS NULL THEN 'not_utf8'
                  WHEN length(text) = 0 THEN 'blank'
                  WHEN frame IS NULL THEN 'not_frame'
                  WHEN vframe IS NULL THEN 'bad_json'
                  WHEN json_type(vframe) <> 'OBJECT' THEN 'not_object'
                  WHEN json_type(vframe, '$.server_name') IS NULL OR json_type(vframe, '$.title') IS NULL THEN 'missing_key'
             END AS reason
      FROM f),
a AS (SELECT *, reason IS NULL AS accepted,
             CASE WHEN reason IS NULL THEN
                  CASE WHEN json_type(vframe, '$.bot') = 'BOOLEAN' AND CAST(json_extract(vframe, '$.bot') AS BOOLEAN)
                       THEN 'Bot' ELSE 'Human' END END AS edit_type
      FROM c),
v AS (SELECT capture_id, line_no, received_at,
             CASE WHEN json_type(vframe, '$.meta.id') IN ('VARCHAR') THEN json_extract_string(vframe, '$.meta.id') END AS event_id,
             CASE WHEN json_type(vframe, '$.type') IN ('VARCHAR') THEN json_extract_string(vframe, '$.type') END AS type,
             CASE WHEN json_type(vframe, '$.namespace') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(vframe, '$.namespace') AS BIGINT) END AS namespace,
             CASE WHEN json_type(vframe, '$.server_name') IN ('VARCHAR') THEN json_extract_string(vframe, '$.server_name') END AS server_name,
             CASE WHEN json_type(vframe, '$.wiki') IN ('VARCHAR') THEN json_extract_string(vframe, '$.wiki') END AS wiki,
             CASE WHEN json_type(vframe, '$.title') IN ('VARCHAR') THEN json_extract_string(vframe, '$.title') END AS title,
             CASE WHEN json_type(vframe, '$.comment') IN ('VARCHAR') THEN json_extract_string(vframe, '$.comment') END AS comment,
             CASE WHEN json_type(vframe, '$.user') IN ('VARCHAR') THEN json_extract_string(vframe, '$.user') END AS "user",
             CASE WHEN json_type(vframe, '$.bot') IN ('BOOLEAN') THEN TRY_CAST(json_extract_string(vframe, '$.bot') AS BOOLEAN) END AS bot,
             CASE WHEN json_type(vframe, '$.minor') IN ('BOOLEAN') THEN TRY_CAST(json_extract_string(vframe, '$.minor') AS BOOLEAN) END AS minor,
             CASE WHEN json_type(vframe, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(vframe, '$.timestamp') AS BIGINT) END AS timestamp,
             CASE WHEN json_type(vframe, '$.length.old') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(vframe, '$.length.old') AS BIGINT) END AS old_length,
             CASE WHEN json_type(vframe, '$.length.new') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(vframe, '$.length.new') AS BIGINT) END AS new_length,
             CASE WHEN json_type(vframe, '$.revision.old') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(vframe, '$.revision.old') AS BIGINT) END AS old_revision,
             CASE WHEN json_type(vframe, '$.revision.new') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(vframe, '$.revision.new') AS BIGINT) END AS new_revision
      FROM a WHERE accepted),
x AS (SELECT * EXCLUDE (received_at) FROM v
      QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS LAST, capture_id, line_no) = 1)
