-- One row per parsed post id: first delivering record, its arrival, delivery count, first text and language.
WITH ok AS (
  SELECT rec_id, received_at, value FROM feed_records
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_exists(value, '$.text')
    AND json_type(value, '$.text') = 'VARCHAR'
),
p AS (
  SELECT rec_id, received_at,
         CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT', 'INTEGER') THEN CAST(value ->> '$.id' AS BIGINT) END AS post_id,
         value ->> '$.text' AS text,
         CASE WHEN json_type(value, '$.lang') = 'VARCHAR' THEN value ->> '$.lang' END AS lang
  FROM ok
)
SELECT post_id, min(rec_id) AS first_rec_id, arg_min(received_at, rec_id) AS first_received_at, count(*) AS deliveries,
       arg_min(text, rec_id) AS text, arg_min(lang, rec_id) AS lang
FROM p WHERE post_id IS NOT NULL GROUP BY post_id
