-- All-time label|topic totals over delimited sentiment lines as received, no limit.
WITH lines AS (
  SELECT line_id, lower(value) AS lv, split_part(value, '|||||', 2) AS label
  FROM wire_lines WHERE channel = 'sentiment' AND contains(value, '|||||')
),
pairs AS (
  SELECT DISTINCT l.line_id, l.label, t.topic
  FROM lines l JOIN topic_tags t ON contains(l.lv, lower(t.tag))
),
counted AS (SELECT label || '|' || topic AS key, count(*) AS total FROM pairs GROUP BY 1)
SELECT key, total FROM counted
