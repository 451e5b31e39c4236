WITH tiles AS (
  SELECT * FROM chl_tiles QUALIFY row_number() OVER (PARTITION BY seq_base ORDER BY tile_id) = 1
), cells AS (
  SELECT t.seq_base + (i - 1) * len(t.lon) + (j - 1) AS obs_seq, t.product_id, t.variable,
         CAST(t.time AS TIMESTAMP) AS time, t.lat[i] AS latitude, t.lon[j] AS longitude,
         CASE WHEN isnan(t."values"[i][j]) THEN NULL ELSE t."values"[i][j] END AS value
  FROM tiles t, range(1, len(t.lat) + 1) r1(i), range(1, len(t.lon) + 1) r2(j)
), sub AS (
  SELECT obs_seq, product_id, variable, time, latitude, longitude, value AS chl FROM cells
  WHERE variable IN ('CHL', 'chl', 'chlor_a')
    AND latitude BETWEEN 51e0 AND 555e-1 AND longitude BETWEEN -11e0 AND -55e-1
    AND time BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-05-30 23:59:59'
), mon AS (
  SELECT s.* FROM sub s JOIN source_products p ON s.product_id = p.product_id
  WHERE p.cadence = 'P1M' AND s.chl IS NOT NULL
), day_ AS (
  SELECT latitude, longitude, date_trunc('month', time) AS mo, avg(chl) AS daily_mean, count(*) AS daily_count
  FROM sub WHERE product_id = 'oc_chl_nrt_daily_4km' AND chl IS NOT NULL GROUP BY 1, 2, 3
), compared AS (
  SELECT m.product_id, m.time, m.latitude, m.longitude, m.chl AS monthly_chl, d.daily_mean, d.daily_count,
         CASE WHEN d.daily_mean = 0 THEN NULL ELSE m.chl / d.daily_mean END AS ratio
  FROM mon m JOIN day_ d ON m.latitude = d.latitude AND m.longitude = d.longitude AND date_trunc('month', m.time) = d.mo
), u_tiles AS (
  SELECT * FROM monthly_uncertainty_tiles QUALIFY row_number() OVER (PARTITION BY seq_base ORDER BY tile_id) = 1
), stated AS (
  SELECT product_id, CAST(time AS TIMESTAMP) AS time, lat[i] AS latitude, lon[j] AS longitude,
         arg_min("values"[i][j], seq_base + (i - 1) * len(lon) + (j - 1)) AS u
  FROM u_tiles, range(1, len(lat) + 1) r1(i), range(1, len(lon) + 1) r2(j)
  WHERE NOT isnan("values"[i][j]) AND "values"[i][j] > 0 GROUP BY 1, 2, 3, 4
)
SELECT c.product_id, c.time, count(u) AS cells, count(*) - count(u) AS cells_without,
       sum(ratio / (u * u)) / sum(1 / (u * u)) AS weighted_ratio,
       avg(CASE WHEN u IS NOT NULL THEN CAST(abs(ratio - 1) <= u / 100 AS INTEGER) END) AS within_share
FROM compared c LEFT JOIN stated s ON c.product_id = s.product_id AND c.time = s.time AND c.latitude = s.latitude AND c.longitude = s.longitude
WHERE ratio IS NOT NULL GROUP BY 1, 2
