-- Label and topic totals of the same posts over three paths, each item read by its path's own rules.
WITH rows AS (
  SELECT item_id AS rid, path, CASE path WHEN 'raw' THEN value ->> '$.text' ELSE value END AS text FROM path_trial
  WHERE path = 'typed' OR (path = 'wire' AND contains(value, '|||||'))
     OR (path = 'raw' AND json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR')
),
c AS (
  SELECT rid,
    trim(regexp_replace(
      regexp_replace(text, '@[A-Za-z0-9]+|[^0-9A-Za-z \t][\pL\pN_]+://[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'),
      '[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'), ' ') AS clean
  FROM rows WHERE path <> 'wire'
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
  SELECT r.rid, r.path, lower(r.text) AS lt, CASE WHEN r.path = 'wire' THEN split_part(r.text, '|||||', 2)
    WHEN coalesce(sc.s, 0) > 0 THEN 'positive' WHEN coalesce(sc.s, 0) = 0 THEN 'neutral' ELSE 'negative' END AS label
  FROM rows r LEFT JOIN score sc USING (rid)
),
pairs AS (SELECT DISTINCT l.rid, l.path, l.label, t.topic FROM labelled l JOIN topic_tags t ON contains(l.lt, lower(t.tag))),
counts AS (
  SELECT label, topic, count(*) FILTER (path = 'typed') AS typed, count(*) FILTER (path = 'raw') AS raw,
         count(*) FILTER (path = 'wire') AS wire FROM pairs GROUP BY label, topic
)
SELECT *, typed - raw AS raw_lost, typed - wire AS wire_lost FROM counts
