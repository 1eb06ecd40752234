-- All-time totals of the three jobs over the lines that their producers send of the raw records.
WITH labelled AS (
WITH sub AS (SELECT * FROM subscriptions WHERE job = 'topic_sentiment'),
terms AS (SELECT lower(t) AS term FROM sub, unnest(track) AS u(t)),
exact AS (
  SELECT term AS word FROM terms WHERE term LIKE '#_%'
  UNION SELECT term FROM terms WHERE term NOT LIKE '#%'
  UNION SELECT '#' || term FROM terms WHERE term NOT LIKE '#%'
),
recs AS (
  SELECT rec_id, value FROM feed_records
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_exists(value, '$.text')
    AND json_type(value, '$.text') = 'VARCHAR'
),
rows AS (
  SELECT rec_id AS rid,
    CASE WHEN json_type(value, '$.lang') = 'VARCHAR' THEN value ->> '$.lang' END AS lang,
    value ->> '$.text' AS text,
    CASE WHEN json_type(value, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(value ->> '$.coordinates.coordinates[0]' AS DOUBLE) END AS lon,
    CASE WHEN json_type(value, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(value ->> '$.coordinates.coordinates[1]' AS DOUBLE) END AS lat
  FROM recs
),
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
framed AS (
  SELECT p.rid AS rec_id, string_split_regex(p.text || '|||||' ||
           CASE WHEN coalesce(sc.s, 0) > 0 THEN 'positive' WHEN coalesce(sc.s, 0) = 0 THEN 'neutral' ELSE 'negative' END,
           '\r\n|\r|\n') AS lines
  FROM passing p LEFT JOIN score sc USING (rid)
)
SELECT rec_id, CAST(i AS INTEGER) AS line_no, lines[i] AS value FROM framed, unnest(range(1, len(lines) + 1)) AS u(i)
),
plain AS (
SELECT * FROM (
WITH sub AS (SELECT * FROM subscriptions WHERE job = 'hashtag_counts'),
terms AS (SELECT lower(t) AS term FROM sub, unnest(track) AS u(t)),
exact AS (
  SELECT term AS word FROM terms WHERE term LIKE '#_%'
  UNION SELECT term FROM terms WHERE term NOT LIKE '#%'
  UNION SELECT '#' || term FROM terms WHERE term NOT LIKE '#%'
),
recs AS (
  SELECT rec_id, value FROM feed_records
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_exists(value, '$.text')
    AND json_type(value, '$.text') = 'VARCHAR'
),
rows AS (
  SELECT rec_id AS rid,
    CASE WHEN json_type(value, '$.lang') = 'VARCHAR' THEN value ->> '$.lang' END AS lang,
    value ->> '$.text' AS text,
    CASE WHEN json_type(value, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(value ->> '$.coordinates.coordinates[0]' AS DOUBLE) END AS lon,
    CASE WHEN json_type(value, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(value ->> '$.coordinates.coordinates[1]' AS DOUBLE) END AS lat
  FROM recs
),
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
framed AS (SELECT rid, string_split_regex(text, '\r\n|\r|\n') AS lines FROM passing)
SELECT 'hashtag_counts' AS job, rid AS rec_id, CAST(i AS INTEGER) AS line_no, lines[i] AS value
FROM framed, unnest(range(1, len(lines) + 1)) AS u(i)
) UNION ALL SELECT * FROM (
WITH sub AS (SELECT * FROM subscriptions WHERE job = 'keyword_counts'),
terms AS (SELECT lower(t) AS term FROM sub, unnest(track) AS u(t)),
exact AS (
  SELECT term AS word FROM terms WHERE term LIKE '#_%'
  UNION SELECT term FROM terms WHERE term NOT LIKE '#%'
  UNION SELECT '#' || term FROM terms WHERE term NOT LIKE '#%'
),
recs AS (
  SELECT rec_id, value FROM feed_records
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_exists(value, '$.text')
    AND json_type(value, '$.text') = 'VARCHAR'
),
rows AS (
  SELECT rec_id AS rid,
    CASE WHEN json_type(value, '$.lang') = 'VARCHAR' THEN value ->> '$.lang' END AS lang,
    value ->> '$.text' AS text,
    CASE WHEN json_type(value, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(value ->> '$.coordinates.coordinates[0]' AS DOUBLE) END AS lon,
    CASE WHEN json_type(value, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(value ->> '$.coordinates.coordinates[1]' AS DOUBLE) END AS lat
  FROM recs
),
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
framed AS (SELECT rid, string_split_regex(text, '\r\n|\r|\n') AS lines FROM passing)
SELECT 'keyword_counts' AS job, rid AS rec_id, CAST(i AS INTEGER) AS line_no, lines[i] AS value
FROM framed, unnest(range(1, len(lines) + 1)) AS u(i)
)
),
mentions AS (
  SELECT DISTINCT rec_id, line_no, split_part(value, '|||||', 2) AS label, topic
  FROM labelled JOIN topic_tags ON contains(lower(value), lower(tag)) WHERE contains(value, '|||||')
),
tokens AS (SELECT job, lower(unnest(string_split(value, ' '))) AS key FROM plain)
SELECT 'topic_sentiment' AS job, label || '|' || topic AS key, count(*) AS total FROM mentions GROUP BY ALL
UNION ALL
SELECT job, key, count(*) AS total FROM tokens
WHERE (job, key) IN (SELECT CASE list_name WHEN 'hashtags' THEN 'hashtag_counts' WHEN 'keywords' THEN 'keyword_counts' END, lower(term)
                     FROM watch_terms)
GROUP BY ALL
