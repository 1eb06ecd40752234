-- Distinct posts mentioning two or more topics with their sorted topics.
WITH p AS (SELECT DISTINCT post_id, text FROM status_posts WHERE text IS NOT NULL),
t AS (SELECT DISTINCT p.post_id, tt.topic FROM p JOIN topic_tags tt ON contains(lower(p.text), lower(tt.tag))),
g AS (SELECT post_id, list_sort(list(topic)) AS topics FROM t GROUP BY post_id)
SELECT post_id, topics, CAST(len(topics) AS INTEGER) AS n_topics FROM g WHERE len(topics) >= 2
