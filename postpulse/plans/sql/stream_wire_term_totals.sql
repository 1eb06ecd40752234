-- All-time watched-term totals per line channel, each channel with its own watch list.
WITH keys AS (
  SELECT channel, lower(unnest(string_split(value, ' '))) AS key FROM wire_lines WHERE channel IN ('hashtags', 'keywords')
)
SELECT k.channel, k.key, count(*) AS total
FROM keys k JOIN (SELECT DISTINCT list_name, lower(term) AS term FROM watch_terms) w
  ON w.list_name = k.channel AND w.term = k.key
GROUP BY k.channel, k.key
