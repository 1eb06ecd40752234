-- Deliveries, distinct posts and distinct authors mentioning each topic, zeros kept.
WITH rows AS (SELECT row_number() OVER () AS rid, post_id, user_id, lower(text) AS lt FROM status_posts WHERE text IS NOT NULL),
tagged AS (SELECT DISTINCT r.rid, r.post_id, r.user_id, t.topic FROM rows r JOIN topic_tags t ON contains(r.lt, lower(t.tag))),
names AS (SELECT DISTINCT topic FROM topic_tags)
SELECT n.topic, count(g.rid) AS deliveries, count(DISTINCT g.post_id) AS posts, count(DISTINCT g.user_id) AS authors
FROM names n LEFT JOIN tagged g ON g.topic = n.topic
GROUP BY n.topic
