-- Console lines of the three leaderboards: keys padded to 40 columns for topic sentiment, key: total otherwise.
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
),
passing AS (
  SELECT r.*, s.job FROM rows r JOIN subscriptions s ON list_contains(s.languages, r.lang)
  WHERE EXISTS (SELECT 1 FROM by_terms b WHERE b.rid = r.rid AND b.sub_id = s.sub_id)
     OR (s.bbox IS NOT NULL AND r.lon BETWEEN s.bbox.west AND s.bbox.east AND r.lat BETWEEN s.bbox.south AND s.bbox.north)
),
c AS (
  SELECT rid,
    trim(regexp_replace(
      regexp_replace(text, '@[A-Za-z0-9]+|[^0-9A-Za-z \t][\pL\pN_]+://[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'),
      '[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'), ' ') AS clean
  FROM passing WHERE job = 'topic_sentiment'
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
  SELECT p.rid, lower(p.text) AS lt,
         CASE WHEN coalesce(sc.s, 0) > 0 THEN 'positive' WHEN coalesce(sc.s, 0) = 0 THEN 'neutral' ELSE 'negative' END AS label
  FROM passing p LEFT JOIN score sc USING (rid) WHERE p.job = 'topic_sentiment'
),
pairs AS (SELECT DISTINCT l.rid, l.label, t.topic FROM labelled l JOIN topic_tags t ON contains(l.lt, lower(t.tag))),
topic_counts AS (SELECT label || '|' || topic AS key, count(*) AS total FROM pairs GROUP BY 1),
term_counts AS (
  SELECT p.job, k.key, count(*) AS total
  FROM passing p, unnest(string_split_regex(p.text, '\r\n|\r|\n| ')) AS u(tok), (SELECT lower(u.tok) AS key) k
  JOIN (SELECT DISTINCT list_name, lower(term) AS term FROM watch_terms) w
    ON w.term = k.key AND w.list_name = CASE p.job WHEN 'hashtag_counts' THEN 'hashtags' ELSE 'keywords' END
  WHERE p.job IN ('hashtag_counts', 'keyword_counts')
  GROUP BY p.job, k.key
),
boards AS (
  SELECT 'topic_sentiment' AS job, key, total FROM topic_counts
  UNION ALL SELECT job, key, total FROM term_counts
),
ranked AS (SELECT job, key, total, row_number() OVER (PARTITION BY job ORDER BY total DESC, key) AS rank FROM boards)
SELECT job, CAST(rank AS INTEGER) AS rank,
       CASE WHEN job = 'topic_sentiment' THEN rpad(key, CAST(greatest(40, length(key)) AS INTEGER), ' ') || ' ' || total
            ELSE key || ': ' || total END AS line
FROM ranked WHERE rank <= 10
