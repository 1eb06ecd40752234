-- Deliveries mentioning the first topic by name, by substring of any of its tags.
SELECT post_id, text FROM status_posts p
WHERE text IS NOT NULL AND EXISTS (
  SELECT 1 FROM topic_tags t WHERE t.topic = (SELECT min(topic) FROM topic_tags) AND contains(lower(p.text), lower(t.tag)))
