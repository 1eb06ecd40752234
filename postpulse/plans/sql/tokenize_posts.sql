-- Tokens of every post: lines cut at CR LF, CR or LF, then at single spaces.
WITH t AS (
  SELECT post_id, string_split_regex(text, '\r\n|\r|\n| ') AS toks
  FROM status_posts WHERE text IS NOT NULL
)
SELECT post_id, CAST(i AS INTEGER) AS token_no, toks[i] AS token, lower(toks[i]) AS key
FROM t, unnest(range(1, len(toks) + 1)) AS u(i)
