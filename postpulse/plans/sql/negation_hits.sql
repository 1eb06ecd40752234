-- Negated lexicon words per negator and the shift negation causes, in thousandths.
WITH c AS (
  SELECT trim(regexp_replace(
      regexp_replace(text, '@[A-Za-z0-9]+|[^0-9A-Za-z \t][\pL\pN_]+://[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'),
      '[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'), ' ') AS clean
  FROM status_posts WHERE text IS NOT NULL
),
tk AS (SELECT regexp_extract_all(lower(clean), '[a-z'']+') AS toks FROM c),
each AS (SELECT toks[i] AS tok, toks[i - 1] AS prev FROM tk, unnest(range(2, len(toks) + 1)) AS u(i))
SELECT e.prev AS negator, e.tok AS term, count(*) AS hits, CAST(count(*) * -3 * any_value(l.weight) AS BIGINT) AS shift
FROM each e JOIN lexicon l ON l.term = e.tok
WHERE e.prev IN (SELECT lower(term) FROM watch_terms WHERE list_name = 'negators')
GROUP BY e.prev, e.tok
