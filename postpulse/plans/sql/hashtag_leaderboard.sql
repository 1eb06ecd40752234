-- Top 10 watched hashtags as exact tokens in posts passing the hashtag_counts subscription.
WITH sub AS (SELECT * FROM subscriptions WHERE job = 'hashtag_counts'),
terms AS (SELECT lower(t) AS term FROM sub, unnest(track) AS u(t)),
exact AS (
  SELECT term AS word FROM terms WHERE term LIKE '#_%'
  UNION SELECT term FROM terms WHERE term NOT LIKE '#%'
  UNION SELECT '#' || term FROM terms WHERE term NOT LIKE '#%'
),
rows AS (SELECT row_number() OVER () AS rid, p.* FROM status_posts p WHERE text IS NOT NULL),
words AS (SELECT rid, unnest(regexp_extract_all(lower(text), '#?[\pL\pN_]+')) AS word FROM rows),
by_terms AS (
  SELECT DISTINCT w.rid FROM words w JOIN exact e ON w.word = e.word
  UNION SELECT DISTINCT w.rid FROM words w WHERE w.word LIKE '#%' AND EXISTS (SELECT 1 FROM terms WHERE term = '#')
),
passing AS (
  SELECT r.* FROM rows r, sub s
  WHERE list_contains(s.languages, r.lang)
    AND (r.rid IN (SELECT rid FROM by_terms)
         OR (s.bbox IS NOT NULL AND r.lon BETWEEN s.bbox.west AND s.bbox.east
             AND r.lat BETWEEN s.bbox.south AND s.bbox.north))
),
keys AS (SELECT lower(unnest(string_split_regex(text, '\r\n|\r|\n| '))) AS key FROM passing),
counted AS (
  SELECT key, count(*) AS total FROM keys
  WHERE key IN (SELECT lower(term) FROM watch_terms WHERE list_name = 'hashtags')
  GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, key) AS INTEGER) AS rank, key, total
FROM counted ORDER BY total DESC, key LIMIT 10
