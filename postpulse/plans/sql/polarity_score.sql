-- Lexicon polarity with negation over the cleaned text of every post delivery.
WITH rows AS (SELECT row_number() OVER () AS rid, post_id, text FROM status_posts WHERE text IS NOT NULL),
c AS (
  SELECT rid, post_id,
    trim(regexp_replace(
      regexp_replace(text, '@[A-Za-z0-9]+|[^0-9A-Za-z \t][\pL\pN_]+://[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'),
      '[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'), ' ') AS clean
  FROM rows
),
tk AS (SELECT rid, regexp_extract_all(lower(clean), '[a-z'']+') AS toks FROM c),
each AS (
  SELECT rid, toks[i] AS tok, CASE WHEN i > 1 THEN toks[i - 1] END AS prev
  FROM tk, unnest(range(1, len(toks) + 1)) AS u(i)
),
hit AS (
  SELECT e.rid, l.weight * CASE WHEN e.prev IN (SELECT lower(term) FROM watch_terms WHERE list_name = 'negators')
                                THEN -1 ELSE 2 END AS contribution
  FROM each e JOIN lexicon l ON l.term = e.tok
),
agg AS (SELECT rid, count(*) AS matched, sum(contribution) AS score_sum FROM hit GROUP BY rid)
SELECT c.post_id, CAST(coalesce(a.matched, 0) AS INTEGER) AS matched,
       CAST(coalesce(a.score_sum, 0) AS BIGINT) AS score_sum,
       CASE WHEN a.matched > 0 THEN a.score_sum / (2000.0 * a.matched) ELSE 0.0 END AS polarity
FROM c LEFT JOIN agg a USING (rid)
