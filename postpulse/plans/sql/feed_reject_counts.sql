-- Raw records per ingest status, all four statuses present.
WITH s AS (
  SELECT CASE
    WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
    WHEN NOT json_exists(value, '$.text') THEN 'no_text'
    WHEN json_type(value, '$.text') <> 'VARCHAR' THEN 'bad_text'
    ELSE 'ok' END AS status
  FROM feed_records
),
names AS (SELECT unnest(['ok', 'malformed', 'no_text', 'bad_text']) AS status)
SELECT n.status, count(s.status) AS records FROM names n LEFT JOIN s USING (status) GROUP BY n.status
