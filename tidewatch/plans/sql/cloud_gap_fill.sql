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
), daily AS (
  SELECT obs_seq, time, latitude, longitude, chl FROM sub WHERE product_id = 'oc_chl_nrt_daily_4km'
), known AS (
  SELECT latitude, longitude, time, arg_min(chl, obs_seq) AS chl FROM daily WHERE chl IS NOT NULL GROUP BY 1, 2, 3
), found AS (
  SELECT d.*, b.time AS t0, b.chl AS c0, a.time AS t1, a.chl AS c1
  FROM daily d
  LEFT JOIN LATERAL (SELECT time, chl FROM known k WHERE k.latitude = d.latitude AND k.longitude = d.longitude AND k.time < d.time
                     ORDER BY k.time DESC LIMIT 1) b ON true
  LEFT JOIN LATERAL (SELECT time, chl FROM known k WHERE k.latitude = d.latitude AND k.longitude = d.longitude AND k.time > d.time
                     ORDER BY k.time LIMIT 1) a ON true
)
SELECT obs_seq, time, latitude, longitude,
       CASE WHEN chl IS NOT NULL THEN chl ELSE c0 + (c1 - c0) * (epoch(time) - epoch(t0)) / (epoch(t1) - epoch(t0)) END AS chl,
       chl IS NULL AND c0 IS NOT NULL AND c1 IS NOT NULL AS filled,
       CASE WHEN chl IS NULL THEN (epoch(t1) - epoch(t0)) / 86400e0 END AS gap_days
FROM found
