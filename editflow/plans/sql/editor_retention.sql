WITH e AS (SELECT DISTINCT server_name, title, bot, "user", timestamp FROM edits),
t AS (SELECT server_name, title, coalesce(bot, false) AS is_bot, "user",
             CASE WHEN timestamp >= 1000000000 AND timestamp < 100000000000 THEN timestamp
                  WHEN timestamp >= 1000000000000 AND timestamp < 100000000000000 THEN timestamp // 1000 END AS s
      FROM e),
d AS (SELECT DISTINCT "user", CAST(make_timestamp(s * 1000000) AS DATE) AS day FROM t WHERE "user" IS NOT NULL AND s IS NOT NULL),
c AS (SELECT "user", CAST(make_timestamp(min(s) * 1000000) AS DATE) AS cohort_day, bool_or(is_bot) AS is_flagged
      FROM t WHERE "user" IS NOT NULL AND s IS NOT NULL GROUP BY ALL),
n AS (SELECT cohort_day, is_flagged, count(*) AS cohort_editors FROM c GROUP BY ALL)
SELECT cohort_day, is_flagged, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS editors, cohort_editors,
       count(*) / cohort_editors AS share
FROM d JOIN c USING ("user") JOIN n USING (cohort_day, is_flagged)
GROUP BY cohort_day, is_flagged, day, cohort_editors
