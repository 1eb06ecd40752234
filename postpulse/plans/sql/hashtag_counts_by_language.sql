-- Watched hashtag occurrences per language, no subscription.
SELECT lang, key, count(*) AS total
FROM (SELECT lang, lower(unnest(string_split_regex(text, '\r\n|\r|\n| '))) AS key FROM status_posts WHERE text IS NOT NULL)
WHERE key IN (SELECT lower(term) FROM watch_terms WHERE list_name = 'hashtags')
GROUP BY lang, key
