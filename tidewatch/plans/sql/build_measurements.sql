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
), resolved AS (
  SELECT product_id,
         CASE min(CASE variable WHEN 'CHL' THEN 1 WHEN 'chl' THEN 2 WHEN 'chlor_a' THEN 3 END)
           WHEN 1 THEN 'CHL' WHEN 2 THEN 'chl' WHEN 3 THEN 'chlor_a' END AS variable
  FROM chl_tiles GROUP BY product_id
), kept AS (
  SELECT s.* FROM sub s JOIN resolved r ON s.product_id = r.product_id AND s.variable = r.variable
  WHERE s.chl IS NOT NULL
),
chosen AS (
  SELECT k.product_id FROM kept k JOIN source_products p ON k.product_id = p.product_id
  GROUP BY k.product_id, p.priority ORDER BY p.priority, k.product_id LIMIT 1
), rows_ AS (
  SELECT obs_seq, time AS "timestamp", latitude, longitude, chl AS chlorophyll_a FROM kept
  WHERE product_id IN (SELECT product_id FROM chosen)
), near AS (
  SELECT r.obs_seq, s.site_id, s.site_name,
         sqrt((r.latitude - s.site_lat) * (r.latitude - s.site_lat) + (r.longitude - s.site_lon) * (r.longitude - s.site_lon)) AS distance
  FROM rows_ r CROSS JOIN monitoring_sites s
  QUALIFY row_number() OVER (PARTITION BY r.obs_seq ORDER BY distance, s.site_ord) = 1
), scored AS (
  SELECT r.*, CASE WHEN n.distance < 0.5e0 THEN n.site_id ELSE 'S999' END AS site_id,
         CASE WHEN n.distance < 0.5e0 THEN n.site_name ELSE 'Open Water' END AS site_name,
         least(0.95e0, greatest(0.05e0, (r.chlorophyll_a - 5e0) / 15e0)) AS bloom_probability
  FROM rows_ r JOIN near n ON r.obs_seq = n.obs_seq
)
SELECT obs_seq, "timestamp", latitude, longitude, chlorophyll_a, site_id, site_name, bloom_probability,
       CASE WHEN bloom_probability > 0e0 AND bloom_probability <= 0.3e0 THEN 'low' WHEN bloom_probability > 0.3e0 AND bloom_probability <= 0.6e0 THEN 'medium' WHEN bloom_probability > 0.6e0 AND bloom_probability <= 0.8e0 THEN 'high' WHEN bloom_probability > 0.8e0 AND bloom_probability <= 1e0 THEN 'critical' END AS risk_level, CAST(chlorophyll_a > 10e0 AS INTEGER) AS bloom_label,
       'copernicus_satellite' AS data_source,
       round(14e0 + 2e0 * sqrt(-2e0 * ln(((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 1, 8) AS BIGINT) + 0.5e0) / 4294967296e0))) * cos(2e0 * pi() * ((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 9, 8) AS BIGINT) + 0.5e0) / 4294967296e0)), 6) AS sst,
       round(3e0 + 1e0 * sqrt(-2e0 * ln(((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 1, 8) AS BIGINT) + 0.5e0) / 4294967296e0))) * sin(2e0 * pi() * ((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 9, 8) AS BIGINT) + 0.5e0) / 4294967296e0)), 6) AS turbidity,
       round(34e0 + 1e0 * sqrt(-2e0 * ln(((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 17, 8) AS BIGINT) + 0.5e0) / 4294967296e0))) * cos(2e0 * pi() * ((CAST('0x' || substr(md5('42:' || CAST(obs_seq AS VARCHAR)), 25, 8) AS BIGINT) + 0.5e0) / 4294967296e0)), 6) AS salinity
FROM scored
