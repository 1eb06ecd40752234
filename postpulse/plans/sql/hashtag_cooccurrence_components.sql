-- Hashtags connected through pairs seen together in at least five distinct posts: smallest member and size.
WITH RECURSIVE p AS (SELECT DISTINCT post_id, text FROM status_posts WHERE text IS NOT NULL),
t AS (SELECT DISTINCT post_id, unnest(regexp_extract_all(lower(text), '#[\pL\pN_]+')) AS tag FROM p),
edges AS (SELECT a.tag AS x, b.tag AS y FROM t a JOIN t b ON a.post_id = b.post_id AND a.tag < b.tag
          GROUP BY a.tag, b.tag HAVING count(*) >= 5),
links AS (SELECT x, y FROM edges UNION SELECT y, x FROM edges),
reach(node, other) AS (
  SELECT x, y FROM links
  UNION
  SELECT r.node, l.y FROM reach r JOIN links l ON l.x = r.other
),
comp AS (SELECT node, least(node, min(other)) AS component FROM reach GROUP BY node)
SELECT node AS tag, component, count(*) OVER (PARTITION BY component) AS size FROM comp
