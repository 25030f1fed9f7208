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
      FROM c)
