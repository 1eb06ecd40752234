-- English posts, repeats kept.
SELECT post_id, user_id, lang, text FROM status_posts WHERE lang = 'en'
