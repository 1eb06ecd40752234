-- At the end of every two-second interval with hashtag lines: top 10 all-time watched hashtag totals so far.
WITH l AS (
  SELECT CAST((floor(epoch_us(received_at) / 2000000) + 1) * 2 AS BIGINT) AS end_s, value
  FROM wire_lines WHERE channel = 'hashtags'
),
ends AS (SELECT DISTINCT end_s FROM l),
k AS (SELECT end_s, lower(unnest(string_split(value, ' '))) AS key FROM l),
c AS (SELECT end_s, key, count(*) AS n FROM k
      WHERE key IN (SELECT lower(term) FROM watch_terms WHERE list_name = 'hashtags') GROUP BY end_s, key),
tot AS (SELECT e.end_s, c.key, CAST(sum(c.n) AS BIGINT) AS total FROM ends e JOIN c ON c.end_s <= e.end_s GROUP BY e.end_s, c.key),
r AS (SELECT end_s, key, total, row_number() OVER (PARTITION BY end_s ORDER BY total DESC, key) AS rank FROM tot)
SELECT to_timestamp(end_s) AS interval_end, CAST(rank AS INTEGER) AS rank, key, total FROM r WHERE rank <= 10
