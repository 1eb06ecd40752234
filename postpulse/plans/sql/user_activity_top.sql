-- Top 20 authors by distinct posts, their share and distinct texts.
WITH p AS (SELECT DISTINCT post_id, user_id, text FROM status_posts),
u AS (SELECT user_id, count(*) AS posts, count(DISTINCT text) AS distinct_texts FROM p GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, posts,
       posts / (SELECT count(*) FROM p) AS share, distinct_texts
FROM u ORDER BY posts DESC, user_id LIMIT 20
