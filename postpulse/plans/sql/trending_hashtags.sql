-- Per hour, the five hashtag keys with the highest lift against the previous hour, among those used 20+ times.
WITH p AS (SELECT DISTINCT post_id, created_at, text FROM status_posts WHERE text IS NOT NULL),
k AS (SELECT date_trunc('hour', created_at) AS hour, lower(unnest(string_split_regex(text, '\r\n|\r|\n| '))) AS key FROM p),
h AS (SELECT hour, key, count(*) AS now FROM k WHERE key LIKE '#_%' GROUP BY hour, key),
j AS (
  SELECT a.hour, a.key, a.now, coalesce(b.now, 0) AS before, (a.now + 1) / (coalesce(b.now, 0) + 1) AS lift
  FROM h a LEFT JOIN h b ON b.key = a.key AND b.hour = a.hour - INTERVAL 1 HOUR
  WHERE a.now >= 20
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY lift DESC, now DESC, key) AS INTEGER) AS rank FROM j)
SELECT hour, rank, key, now, before, lift FROM r WHERE rank <= 5
