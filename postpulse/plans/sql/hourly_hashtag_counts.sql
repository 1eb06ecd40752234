-- Watched hashtag occurrences per posting hour, each post once.
WITH p AS (SELECT DISTINCT post_id, created_at, text FROM status_posts WHERE text IS NOT NULL),
k AS (SELECT date_trunc('hour', created_at) AS hour, lower(unnest(string_split_regex(text, '\r\n|\r|\n| '))) AS key FROM p)
SELECT hour, key, count(*) AS total FROM k
WHERE key IN (SELECT lower(term) FROM watch_terms WHERE list_name = 'hashtags')
GROUP BY hour, key
