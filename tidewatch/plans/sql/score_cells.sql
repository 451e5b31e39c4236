WITH tiles AS (
  SELECT * FROM chl_tiles QUALIFY row_number() OVER (PARTITION BY seq_base ORDER BY tile_id) = 1
), cells AS (
  SELECT t.seq_base + (i - 1) * len(t.lon) + (j - 1) AS obs_seq, t.product_id, t.variable,
         CAST(t.time AS TIMESTAMP) AS time, t.lat[i] AS latitude, t.lon[j] AS longitude,
         CASE WHEN isnan(t."values"[i][j]) THEN NULL ELSE t."values"[i][j] END AS value
  FROM tiles t, range(1, len(t.lat) + 1) r1(i), range(1, len(t.lon) + 1) r2(j)
), s AS (
  SELECT obs_seq, value AS chlorophyll_a, CASE WHEN value IS NOT NULL THEN least(0.95e0, greatest(0.05e0, (value - 5e0) / 15e0)) END AS p FROM cells WHERE variable IN ('CHL', 'chl', 'chlor_a')
)
SELECT obs_seq, chlorophyll_a, p AS bloom_probability, CASE WHEN p > 0e0 AND p <= 0.3e0 THEN 'low' WHEN p > 0.3e0 AND p <= 0.6e0 THEN 'medium' WHEN p > 0.6e0 AND p <= 0.8e0 THEN 'high' WHEN p > 0.8e0 AND p <= 1e0 THEN 'critical' END AS risk_level,
       CAST(chlorophyll_a > 10e0 AS INTEGER) AS bloom_label
FROM s
