-- Deliveries mentioning a tracked term of each subscription (language and box ignored).
WITH terms AS (SELECT sub_id, lower(t) AS term FROM subscriptions, unnest(track) AS u(t)),
exact AS (
  SELECT sub_id, term AS word FROM terms WHERE term LIKE '#_%'
  UNION SELECT sub_id, term FROM terms WHERE term NOT LIKE '#%'
  UNION SELECT sub_id, '#' || term FROM terms WHERE term NOT LIKE '#%'
),
rows AS (SELECT row_number() OVER () AS rid, p.* FROM status_posts p WHERE text IS NOT NULL),
words AS (SELECT rid, unnest(regexp_extract_all(lower(text), '#?[\pL\pN_]+')) AS word FROM rows),
by_terms AS (
  SELECT DISTINCT w.rid, e.sub_id FROM words w JOIN exact e ON w.word = e.word
  UNION SELECT DISTINCT w.rid, t.sub_id FROM words w JOIN terms t ON t.term = '#' AND w.word LIKE '#%'
)
SELECT b.sub_id, r.post_id, r.text FROM by_terms b JOIN rows r USING (rid)
