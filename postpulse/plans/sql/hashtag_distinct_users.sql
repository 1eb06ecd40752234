-- Per watched hashtag: occurrences, distinct authors and the top author's share.
WITH w AS (SELECT DISTINCT lower(term) AS key FROM watch_terms WHERE list_name = 'hashtags'),
k AS (SELECT user_id, lower(unnest(string_split_regex(text, '\r\n|\r|\n| '))) AS key FROM status_posts WHERE text IS NOT NULL),
per AS (SELECT key, user_id, count(*) AS n FROM k WHERE key IN (SELECT key FROM w) GROUP BY key, user_id),
agg AS (SELECT key, sum(n) AS occurrences, count(*) AS authors, max(n) AS top FROM per GROUP BY key)
SELECT w.key, CAST(coalesce(a.occurrences, 0) AS BIGINT) AS occurrences, coalesce(a.authors, 0) AS authors,
       a.top / a.occurrences AS top_author_share
FROM w LEFT JOIN agg a USING (key)
