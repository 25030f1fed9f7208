WITH t AS (SELECT capture_id, line_no, try(decode(line)) AS text FROM feed_lines),
f AS (SELECT capture_id, line_no, coalesce(starts_with(text, 'data: '), false) AS is_data,
             CASE WHEN starts_with(text, 'data: ') THEN substring(text, 7) END AS frame
      FROM t),
n AS (SELECT *, coalesce(lag(is_data) OVER w, false) AS prev_data FROM f
      WINDOW w AS (PARTITION BY capture_id ORDER BY line_no)),
r AS (SELECT *, sum(CASE WHEN is_data AND NOT prev_data THEN 1 ELSE 0 END)
                  OVER (PARTITION BY capture_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS run
      FROM n),
g AS (SELECT capture_id, run, min(line_no) AS first_line_no, count(*) AS lines,
             string_agg(frame, chr(10) ORDER BY line_no) AS joined
      FROM r WHERE is_data GROUP BY capture_id, run HAVING count(*) >= 2),
v AS (SELECT *, CASE WHEN json_valid(joined) THEN joined END AS j FROM g)
SELECT capture_id, first_line_no, CAST(lines AS BIGINT) AS lines,
       coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.server_name') IS NOT NULL
                AND json_type(j, '$.title') IS NOT NULL, false) AS recovers
FROM v
