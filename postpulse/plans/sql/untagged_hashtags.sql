-- Top 20 hashtags no topic tag is a substring of.
WITH h AS (SELECT post_id, unnest(regexp_extract_all(lower(text), '#[\pL\pN_]+')) AS hashtag FROM status_posts WHERE text IS NOT NULL),
u AS (SELECT * FROM h WHERE NOT EXISTS (SELECT 1 FROM topic_tags t WHERE contains(h.hashtag, lower(t.tag)))),
c AS (SELECT hashtag, count(*) AS occurrences, count(DISTINCT post_id) AS posts FROM u GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, hashtag) AS INTEGER) AS rank, hashtag, occurrences, posts
FROM c ORDER BY occurrences DESC, hashtag LIMIT 20
