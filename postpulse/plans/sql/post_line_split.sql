-- Physical lines of every post.
WITH t AS (
  SELECT post_id, string_split_regex(text, '\r\n|\r|\n') AS lines
  FROM status_posts WHERE text IS NOT NULL
)
SELECT post_id, CAST(i AS INTEGER) AS line_no, lines[i] AS line
FROM t, unnest(range(1, len(lines) + 1)) AS u(i)
