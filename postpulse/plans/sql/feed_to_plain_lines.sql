-- Ok raw records passing the hashtag_counts or keyword_counts subscription, cut into lines.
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
