-- Hashtag pairs together in at least five distinct posts, with Jaccard similarity.
WITH p AS (SELECT DISTINCT post_id, text FROM status_posts WHERE text IS NOT NULL),
t AS (SELECT DISTINCT post_id, unnest(regexp_extract_all(lower(text), '#[\pL\pN_]+')) AS tag FROM p),
n AS (SELECT tag, count(*) AS tag_posts FROM t GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts FROM t a JOIN t b ON a.post_id = b.post_id AND a.tag < b.tag
          GROUP BY a.tag, b.tag HAVING count(*) >= 5)
SELECT tag_a, tag_b, posts, posts / (na.tag_posts + nb.tag_posts - posts) AS jaccard
FROM pairs JOIN n na ON na.tag = tag_a JOIN n nb ON nb.tag = tag_b
