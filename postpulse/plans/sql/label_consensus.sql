-- Plurality label per judged post among valid normalised judgements.
WITH v AS (
  SELECT post_id, lower(trim(label)) AS label FROM post_labels
  WHERE lower(trim(label)) IN ('positive', 'neutral', 'negative')
),
c AS (SELECT post_id, label, count(*) AS n FROM v GROUP BY post_id, label),
t AS (SELECT post_id, sum(n) AS judgements, max(n) AS best FROM c GROUP BY post_id),
w AS (SELECT c.post_id, any_value(c.label) AS label, count(*) AS winners FROM c JOIN t USING (post_id)
      WHERE c.n = t.best GROUP BY c.post_id)
SELECT t.post_id, CAST(t.judgements AS BIGINT) AS judgements,
       CASE WHEN w.winners = 1 THEN w.label END AS consensus,
       CASE WHEN w.winners = 1 THEN t.best / t.judgements END AS agreement
FROM t JOIN w USING (post_id)
