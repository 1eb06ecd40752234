-- Posts containing both keywords of each pair of watched keywords.
WITH p AS (SELECT DISTINCT post_id, text FROM status_posts WHERE text IS NOT NULL),
k AS (SELECT DISTINCT post_id, key FROM (
        SELECT post_id, lower(unnest(string_split_regex(text, '\r\n|\r|\n| '))) AS key FROM p)
      WHERE key IN (SELECT lower(term) FROM watch_terms WHERE list_name = 'keywords'))
SELECT a.key AS term_a, b.key AS term_b, count(*) AS posts
FROM k a JOIN k b ON a.post_id = b.post_id AND a.key < b.key
GROUP BY a.key, b.key
