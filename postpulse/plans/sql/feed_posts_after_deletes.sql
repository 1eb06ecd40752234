-- First delivery of every post in the feed that no delete notice names.
WITH r AS (SELECT * FROM feed_records WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
gone AS (
  SELECT TRY_CAST(value ->> '$.delete.status.id' AS BIGINT) AS post_id FROM r
  WHERE NOT json_exists(value, '$.text') AND json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
),
posts AS (
  SELECT CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value ->> '$.id' AS BIGINT) END AS post_id, rec_id,
    CASE WHEN json_type(value, '$.created_at') = 'VARCHAR'
         THEN try_strptime(substr(value ->> '$.created_at', 5), '%b %d %H:%M:%S %z %Y') END AS created_at,
    CASE WHEN json_type(value, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value ->> '$.user.id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(value, '$.lang') = 'VARCHAR' THEN value ->> '$.lang' END AS lang, value ->> '$.text' AS text
  FROM r WHERE json_type(value, '$.text') = 'VARCHAR'
)
SELECT post_id, rec_id AS first_rec_id, created_at, user_id, lang, text FROM posts
WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM gone WHERE post_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY rec_id) = 1
