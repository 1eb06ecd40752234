-- One row per (subscription, delivery) passing language AND (tracked term OR box).
WITH terms AS (SELECT sub_id, lower(t) AS term FROM subscriptions, unnest(track) AS u(t)),
exact AS (
  SELECT sub_id, term AS word FROM terms WHERE term LIKE '#_%'
  UNION SELECT sub_id, term FROM terms WHERE term NOT LIKE '#%'
  UNION SELECT sub_id, '#' || term FROM terms WHERE term NOT LIKE '#%'
),
rows AS (SELECT row_number() OVER () AS rid, p.* FROM status_posts p),
words AS (SELECT rid, unnest(regexp_extract_all(lower(text), '#?[\pL\pN_]+')) AS word FROM rows WHERE text IS NOT NULL),
by_terms AS (
  SELECT DISTINCT w.rid, e.sub_id FROM words w JOIN exact e ON w.word = e.word
  UNION SELECT DISTINCT w.rid, t.sub_id FROM words w JOIN terms t ON t.term = '#' AND w.word LIKE '#%'
)
SELECT s.sub_id, s.job, r.post_id
FROM rows r JOIN subscriptions s ON list_contains(s.languages, r.lang)
WHERE EXISTS (SELECT 1 FROM by_terms b WHERE b.rid = r.rid AND b.sub_id = s.sub_id)
   OR (s.bbox IS NOT NULL AND r.lon BETWEEN s.bbox.west AND s.bbox.east AND r.lat BETWEEN s.bbox.south AND s.bbox.north)
