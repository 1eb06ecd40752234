-- Watched hashtag counts over the hashtag channel's lines as received.
WITH keys AS (
  SELECT lower(unnest(string_split(value, ' '))) AS key FROM wire_lines WHERE channel = 'hashtags'
),
counted AS (
  SELECT key, count(*) AS total FROM keys
  WHERE key IN (SELECT lower(term) FROM watch_terms WHERE list_name = 'hashtags')
  GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, key) AS INTEGER) AS rank, key, total
FROM counted ORDER BY total DESC, key LIMIT 10
