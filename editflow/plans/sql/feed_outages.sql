WITH d AS (SELECT DISTINCT received_at FROM feed_lines WHERE received_at IS NOT NULL),
n AS (SELECT received_at, lead(received_at) OVER (ORDER BY received_at) AS following FROM d)
SELECT received_at AS silent_from, following AS silent_until, (epoch_us(following) - epoch_us(received_at)) / 1000000 AS seconds
FROM n WHERE epoch_us(following) - epoch_us(received_at) > 30000000
