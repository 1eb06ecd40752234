-- Raw records that cannot become posts, with their status and original value.
SELECT rec_id, received_at, status, value FROM (
  SELECT rec_id, received_at, value, CASE
      WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
      WHEN NOT json_exists(value, '$.text') THEN 'no_text'
      WHEN json_type(value, '$.text') <> 'VARCHAR' THEN 'bad_text'
      ELSE 'ok' END AS status
  FROM feed_records)
WHERE status <> 'ok'
