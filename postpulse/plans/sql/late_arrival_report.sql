-- Delivery delay per UTC day of posting.
WITH d AS (SELECT CAST(created_at AS DATE) AS day, epoch_us(received_at) - epoch_us(created_at) AS us FROM status_posts)
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE us > 60000000) AS late_1m,
       count(*) FILTER (WHERE us > 3600000000) AS late_1h,
       count(*) FILTER (WHERE us > 86400000000) AS late_1d,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_s
FROM d GROUP BY day
