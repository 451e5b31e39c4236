WITH m AS (
  SELECT obs_seq,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d')
              WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp",
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(chlorophyll_a) THEN NULL ELSE chlorophyll_a END AS chlorophyll_a, site_id, site_name,
         CASE WHEN isnan(bloom_probability) THEN NULL ELSE bloom_probability END AS bloom_probability, risk_level, bloom_label, data_source,
         CASE WHEN isnan(sst) THEN NULL ELSE sst END AS sea_surface_temperature, CASE WHEN isnan(turbidity) THEN NULL ELSE turbidity END AS turbidity, CASE WHEN isnan(salinity) THEN NULL ELSE salinity END AS salinity
  FROM (SELECT min(obs_seq) AS obs_seq, * EXCLUDE (obs_seq) FROM bloom_measurements GROUP BY ALL)
), usable AS (
  SELECT * FROM m WHERE "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND chlorophyll_a IS NOT NULL
)
SELECT b.obs_seq, b.chlorophyll_a AS buoy_chl, count(*) AS satellite_rows, avg(s.chlorophyll_a) AS satellite_mean,
       CASE WHEN b.chlorophyll_a <> 0 THEN avg(s.chlorophyll_a) / b.chlorophyll_a END AS ratio
FROM usable b JOIN usable s ON CAST(b."timestamp" AS DATE) = CAST(s."timestamp" AS DATE)
  AND abs(b.latitude - s.latitude) < 0.062e0 AND abs(b.longitude - s.longitude) < 0.062e0
WHERE b.data_source = 'in_situ_buoy' AND s.data_source = 'satellite_l4' GROUP BY 1, 2
