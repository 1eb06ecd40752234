-- Posts inside each subscription's box, edges inclusive.
SELECT s.sub_id, p.post_id, p.lon, p.lat
FROM status_posts p JOIN subscriptions s
  ON s.bbox IS NOT NULL AND p.lon BETWEEN s.bbox.west AND s.bbox.east AND p.lat BETWEEN s.bbox.south AND s.bbox.north
