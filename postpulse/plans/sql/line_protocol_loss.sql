-- Topic mentions in whole subscribed texts against mentions in their last line only.
WITH sub AS (SELECT * FROM subscriptions WHERE job = 'topic_sentiment'),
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
  SELECT r.rid, lower(r.text) AS whole, lower(string_split_regex(r.text, '\r\n|\r|\n')[-1]) AS last
  FROM rows r, sub s
  WHERE list_contains(s.languages, r.lang)
    AND (r.rid IN (SELECT rid FROM by_terms)
         OR (s.bbox IS NOT NULL AND r.lon BETWEEN s.bbox.west AND s.bbox.east AND r.lat BETWEEN s.bbox.south AND s.bbox.north))
),
names AS (SELECT DISTINCT topic FROM topic_tags),
w AS (SELECT DISTINCT p.rid, t.topic FROM passing p JOIN topic_tags t ON contains(p.whole, lower(t.tag))),
l AS (SELECT DISTINCT p.rid, t.topic FROM passing p JOIN topic_tags t ON contains(p.last, lower(t.tag)))
SELECT n.topic,
       (SELECT count(*) FROM w WHERE w.topic = n.topic) AS whole,
       (SELECT count(*) FROM l WHERE l.topic = n.topic) AS last_line,
       (SELECT count(*) FROM w WHERE w.topic = n.topic) - (SELECT count(*) FROM l WHERE l.topic = n.topic) AS lost
FROM names n
