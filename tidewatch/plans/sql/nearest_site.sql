WITH tiles AS (
  SELECT * FROM chl_tiles QUALIFY row_number() OVER (PARTITION BY seq_base ORDER BY tile_id) = 1
), cells AS (
  SELECT t.seq_base + (i - 1) * len(t.lon) + (j - 1) AS obs_seq, t.product_id, t.variable,
         CAST(t.time AS TIMESTAMP) AS time, t.lat[i] AS latitude, t.lon[j] AS longitude,
         CASE WHEN isnan(t."values"[i][j]) THEN NULL ELSE t."values"[i][j] END AS value
  FROM tiles t, range(1, len(t.lat) + 1) r1(i), range(1, len(t.lon) + 1) r2(j)
), pos AS (SELECT DISTINCT latitude, longitude FROM cells), near AS (
  SELECT p.latitude, p.longitude, s.site_id, s.site_name,
         sqrt((p.latitude - s.site_lat) * (p.latitude - s.site_lat) + (p.longitude - s.site_lon) * (p.longitude - s.site_lon)) AS distance
  FROM pos p CROSS JOIN monitoring_sites s
  QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY distance, s.site_ord) = 1
)
SELECT latitude, longitude,
       CASE WHEN distance < 0.5e0 THEN site_id ELSE 'S999' END AS site_id,
       CASE WHEN distance < 0.5e0 THEN site_name ELSE 'Open Water' END AS site_name, distance
FROM near
