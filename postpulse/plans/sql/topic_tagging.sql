-- One row per (post delivery, mentioned topic); deliveries repeat as stored.
WITH rows AS (SELECT row_number() OVER () AS rid, post_id, lower(text) AS lt FROM status_posts WHERE text IS NOT NULL)
SELECT post_id, topic FROM (
  SELECT DISTINCT r.rid, r.post_id, t.topic FROM rows r JOIN topic_tags t ON contains(r.lt, lower(t.tag))
)
