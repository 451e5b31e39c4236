WITH t AS (
  SELECT product_id, seq_base, time, count(*) AS n, min(ingested_at) AS first_at FROM chl_tiles GROUP BY 1, 2, 3
)
SELECT product_id, CAST(time AS DATE) AS day, count(*) AS tiles, sum(n) AS deliveries, sum(n) - count(*) AS repeats,
       count(*) FILTER (WHERE first_at > time + INTERVAL 72 HOURS) AS late_tiles
FROM t GROUP BY 1, 2
