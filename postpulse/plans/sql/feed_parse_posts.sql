-- Typed posts from every ok raw record; members of another JSON kind become null.
SELECT rec_id, received_at,
  CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value ->> '$.id' AS BIGINT) END AS post_id,
  CASE WHEN json_type(value, '$.created_at') = 'VARCHAR'
       THEN try_strptime(substr(value ->> '$.created_at', 5), '%b %d %H:%M:%S %z %Y') END AS created_at,
  CASE WHEN json_type(value, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value ->> '$.user.id' AS BIGINT) END AS user_id,
  CASE WHEN json_type(value, '$.lang') = 'VARCHAR' THEN value ->> '$.lang' END AS lang,
  value ->> '$.text' AS text,
  CASE WHEN json_type(value, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(value ->> '$.coordinates.coordinates[0]' AS DOUBLE) END AS lon,
  CASE WHEN json_type(value, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(value ->> '$.coordinates.coordinates[1]' AS DOUBLE) END AS lat
FROM feed_records
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_exists(value, '$.text')
  AND json_type(value, '$.text') = 'VARCHAR'
