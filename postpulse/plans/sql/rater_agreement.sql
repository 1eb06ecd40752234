-- Per rater: judgements compared with the plurality of the same post's other judgements.
WITH v AS (
  SELECT label_id, post_id, rater_id, lower(trim(label)) AS label FROM post_labels
  WHERE lower(trim(label)) IN ('positive', 'neutral', 'negative')
),
o AS (
  SELECT a.label_id, a.rater_id, a.label, b.label AS other, count(b.label_id) AS n
  FROM v a LEFT JOIN v b ON a.post_id = b.post_id AND a.label_id <> b.label_id
  GROUP BY a.label_id, a.rater_id, a.label, b.label
),
best AS (SELECT label_id, max(n) AS top FROM o WHERE other IS NOT NULL GROUP BY label_id),
cons AS (
  SELECT o.label_id, CASE WHEN count(*) = 1 THEN any_value(o.other) END AS others
  FROM o JOIN best USING (label_id) WHERE o.n = best.top AND o.other IS NOT NULL GROUP BY o.label_id
),
j AS (SELECT DISTINCT v.label_id, v.rater_id, v.label, c.others FROM v LEFT JOIN cons c USING (label_id))
SELECT rater_id, count(*) AS judged, count(others) AS compared,
       count(*) FILTER (WHERE label = others) AS agree,
       CASE WHEN count(others) > 0 THEN count(*) FILTER (WHERE label = others) / count(others) END AS rate
FROM j GROUP BY rater_id
