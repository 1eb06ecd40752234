-- Per (author, topic, label): subscribed (delivery, topic) pairs and distinct posts.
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
  SELECT r.* FROM rows r, sub s
  WHERE list_contains(s.languages, r.lang)
    AND (r.rid IN (SELECT rid FROM by_terms)
         OR (s.bbox IS NOT NULL AND r.lon BETWEEN s.bbox.west AND s.bbox.east AND r.lat BETWEEN s.bbox.south AND s.bbox.north))
),
c AS (
  SELECT rid,
    trim(regexp_replace(
      regexp_replace(text, '@[A-Za-z0-9]+|[^0-9A-Za-z \t][\pL\pN_]+://[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'),
      '[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'), ' ') AS clean
  FROM passing
),
tk AS (SELECT rid, regexp_extract_all(lower(clean), '[a-z'']+') AS toks FROM c),
each AS (SELECT rid, toks[i] AS tok, CASE WHEN i > 1 THEN toks[i - 1] END AS prev FROM tk, unnest(range(1, len(toks) + 1)) AS u(i)),
hit AS (
  SELECT e.rid, l.weight * CASE WHEN e.prev IN (SELECT lower(term) FROM watch_terms WHERE list_name = 'negators')
                                THEN -1 ELSE 2 END AS contribution
  FROM each e JOIN lexicon l ON l.term = e.tok
),
score AS (SELECT rid, sum(contribution) AS s FROM hit GROUP BY rid),
labelled AS (
  SELECT p.rid, p.post_id, p.user_id, lower(p.text) AS lt,
         CASE WHEN coalesce(sc.s, 0) > 0 THEN 'positive' WHEN coalesce(sc.s, 0) = 0 THEN 'neutral' ELSE 'negative' END AS label
  FROM passing p LEFT JOIN score sc USING (rid)
),
pairs AS (SELECT DISTINCT l.rid, l.post_id, l.user_id, l.label, t.topic FROM labelled l JOIN topic_tags t ON contains(l.lt, lower(t.tag)))
SELECT user_id, topic, label, count(*) AS total, count(DISTINCT post_id) AS posts FROM pairs GROUP BY user_id, topic, label
