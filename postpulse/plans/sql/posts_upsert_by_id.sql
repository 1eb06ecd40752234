-- The merged post table: one row per post id, the delivery with the latest arrival (copies are identical).
SELECT DISTINCT ON (post_id) post_id, created_at, received_at, user_id, lang, text, lon, lat
FROM status_posts ORDER BY post_id, received_at DESC
