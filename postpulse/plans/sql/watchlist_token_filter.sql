-- Tokens equal to a term of the hashtags watch list, with their position.
WITH t AS (
  SELECT post_id, string_split_regex(text, '\r\n|\r|\n| ') AS toks FROM status_posts WHERE text IS NOT NULL
),
k AS (SELECT post_id, CAST(i AS INTEGER) AS token_no, lower(toks[i]) AS key FROM t, unnest(range(1, len(toks) + 1)) AS u(i))
SELECT post_id, token_no, key FROM k
WHERE key IN (SELECT lower(term) FROM watch_terms WHERE list_name = 'hashtags')
