-- Top 10 hashtag tokens of English posts.
WITH k AS (
  SELECT key, count(*) AS total
  FROM (SELECT lower(unnest(string_split_regex(text, '\r\n|\r|\n| '))) AS key FROM status_posts
        WHERE lang = 'en' AND text IS NOT NULL)
  WHERE key LIKE '#_%' GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, key) AS INTEGER) AS rank, key, total
FROM k ORDER BY total DESC, key LIMIT 10
