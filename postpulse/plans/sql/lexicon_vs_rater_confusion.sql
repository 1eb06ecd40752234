-- Rater consensus against the lexicon label over judged posts with text, all nine pairs.
WITH v AS (
  SELECT post_id, lower(trim(label)) AS label FROM post_labels
  WHERE lower(trim(label)) IN ('positive', 'neutral', 'negative')
),
c AS (SELECT post_id, label, count(*) AS n FROM v GROUP BY post_id, label),
t AS (SELECT post_id, max(n) AS best FROM c GROUP BY post_id),
w AS (SELECT c.post_id, any_value(c.label) AS label, count(*) AS winners FROM c JOIN t USING (post_id)
      WHERE c.n = t.best GROUP BY c.post_id),
cons AS (SELECT post_id, label AS consensus FROM w WHERE winners = 1),
p AS (SELECT DISTINCT post_id, text FROM status_posts WHERE text IS NOT NULL),
j AS (SELECT p.post_id, p.text, cons.consensus FROM p JOIN cons USING (post_id)),
cl AS (
  SELECT post_id, consensus,
    trim(regexp_replace(
      regexp_replace(text, '@[A-Za-z0-9]+|[^0-9A-Za-z \t][\pL\pN_]+://[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'),
      '[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'), ' ') AS clean
  FROM j
),
tk AS (SELECT post_id, regexp_extract_all(lower(clean), '[a-z'']+') AS toks FROM cl),
each AS (SELECT post_id, toks[i] AS tok, CASE WHEN i > 1 THEN toks[i - 1] END AS prev FROM tk, unnest(range(1, len(toks) + 1)) AS u(i)),
hit AS (
  SELECT e.post_id, l.weight * CASE WHEN e.prev IN (SELECT lower(term) FROM watch_terms WHERE list_name = 'negators')
                                    THEN -1 ELSE 2 END AS contribution
  FROM each e JOIN lexicon l ON l.term = e.tok
),
sc AS (SELECT post_id, sum(contribution) AS s FROM hit GROUP BY post_id),
pred AS (
  SELECT cl.post_id, cl.consensus,
         CASE WHEN coalesce(sc.s, 0) > 0 THEN 'positive' WHEN coalesce(sc.s, 0) = 0 THEN 'neutral' ELSE 'negative' END AS predicted
  FROM cl LEFT JOIN sc USING (post_id)
),
grid AS (SELECT a.l AS consensus, b.l AS predicted
         FROM (SELECT unnest(['positive', 'neutral', 'negative']) AS l) a, (SELECT unnest(['positive', 'neutral', 'negative']) AS l) b)
SELECT g.consensus, g.predicted, count(p.post_id) AS posts
FROM grid g LEFT JOIN pred p ON p.consensus = g.consensus AND p.predicted = g.predicted
GROUP BY g.consensus, g.predicted
