-- include: _change_events.sql
, k AS (SELECT server_name, CASE WHEN bot THEN 'Bot' ELSE 'Human' END AS edit_type, title,
             coalesce(new_length - coalesce(old_length, 0), 0) AS change
      FROM x WHERE type IN ('edit', 'new'))
SELECT server_name, edit_type, count(*) AS edits, CAST(sum(greatest(change, 0)) AS BIGINT) AS bytes_added,
       CAST(sum(greatest(-change, 0)) AS BIGINT) AS bytes_removed, count(DISTINCT title) AS pages
FROM k GROUP BY ALL
