-- Occurrences and distinct posts of every hashtag and keyword watch term, zeros kept.
WITH w AS (SELECT list_name, lower(term) AS term FROM watch_terms WHERE list_name IN ('hashtags', 'keywords')),
k AS (SELECT post_id, lower(unnest(string_split_regex(text, '\r\n|\r|\n| '))) AS key FROM status_posts WHERE text IS NOT NULL),
c AS (SELECT key, count(*) AS occurrences, count(DISTINCT post_id) AS posts FROM k
      WHERE key IN (SELECT term FROM w) GROUP BY key)
SELECT w.list_name, w.term, coalesce(c.occurrences, 0) AS occurrences, coalesce(c.posts, 0) AS posts
FROM w LEFT JOIN c ON c.key = w.term
