-- Top 50 English scorer tokens missing from the lexicon, and the share of rows with any lexicon word.
WITH en AS (SELECT row_number() OVER () AS rid, text FROM status_posts WHERE lang = 'en' AND text IS NOT NULL),
c AS (
  SELECT rid,
    trim(regexp_replace(
      regexp_replace(text, '@[A-Za-z0-9]+|[^0-9A-Za-z \t][\pL\pN_]+://[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'),
      '[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'), ' ') AS clean
  FROM en
),
t AS (SELECT rid, unnest(regexp_extract_all(lower(clean), '[a-z'']+')) AS token FROM c),
cov AS (SELECT count(DISTINCT t.rid) FILTER (WHERE l.term IS NOT NULL) / (SELECT count(*) FROM en) AS coverage
        FROM t LEFT JOIN lexicon l ON l.term = t.token),
missed AS (SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS posts FROM t
           WHERE token NOT IN (SELECT term FROM lexicon) GROUP BY token),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences, posts FROM missed)
SELECT rank, token, occurrences, posts, (SELECT coverage FROM cov) AS coverage FROM ranked WHERE rank <= 50
