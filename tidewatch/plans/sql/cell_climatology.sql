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
), dc AS (SELECT * FROM sub WHERE product_id = 'oc_chl_nrt_daily_4km' AND chl IS NOT NULL)
SELECT latitude, longitude, count(*) AS days_valid, avg(chl) AS chl_mean, stddev_samp(chl) AS chl_sd, max(chl) AS chl_max
FROM dc GROUP BY 1, 2
