WITH e AS (SELECT server_name, CAST(floor(("timestamp" - 1772409600) / 3600.0) AS BIGINT) AS h
           FROM edits WHERE server_name IS NOT NULL AND "timestamp" >= 1772409600 AND "timestamp" < 1773014400),
sites AS (SELECT DISTINCT server_name FROM e),
grid AS (SELECT server_name, h FROM sites, range(0, 168) AS t(h)),
c AS (SELECT g.server_name, g.h, count(e.h) AS edits FROM grid g LEFT JOIN e USING (server_name, h) GROUP BY 1, 2),
s AS (SELECT server_name, avg(edits) AS mean, stddev_pop(edits) AS sd FROM c GROUP BY 1)
SELECT server_name, to_timestamp(1772409600 + h * 3600) AS window_start, CAST(edits AS BIGINT) AS edits,
       mean, sd AS stddev
FROM c JOIN s USING (server_name) WHERE edits > mean + 3 * sd
