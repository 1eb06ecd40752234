-- Occurrences of every non-empty lower-cased token.
SELECT key, count(*) AS total
FROM (SELECT lower(unnest(string_split_regex(text, '\r\n|\r|\n| '))) AS key
      FROM status_posts WHERE text IS NOT NULL)
WHERE key <> ''
GROUP BY key
