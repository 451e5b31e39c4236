WITH m AS (
  SELECT obs_seq,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d')
              WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4}') THEN try_strptime("timestamp", '%d/%m/%Y') END AS "timestamp",
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(chlorophyll_a) THEN NULL ELSE chlorophyll_a END AS chlorophyll_a, site_id, site_name,
         CASE WHEN isnan(bloom_probability) THEN NULL ELSE bloom_probability END AS bloom_probability, risk_level, bloom_label, data_source,
         CASE WHEN isnan(sst) THEN NULL ELSE sst END AS sea_surface_temperature, CASE WHEN isnan(turbidity) THEN NULL ELSE turbidity END AS turbidity, CASE WHEN isnan(salinity) THEN NULL ELSE salinity END AS salinity
  FROM bloom_measurements
), p AS (
  SELECT m.* REPLACE (CASE WHEN m.site_id = 'S999' THEN 'Open Water' ELSE coalesce(s.site_name, m.site_name) END AS site_name,
                      least(0.95e0, greatest(0.05e0, (chlorophyll_a - 5e0) / 15e0)) AS bloom_probability)
  FROM m LEFT JOIN monitoring_sites s ON m.site_id = s.site_id
  WHERE "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND chlorophyll_a IS NOT NULL
), scored AS (
  SELECT * REPLACE (CASE WHEN bloom_probability <= 0.3e0 THEN 'low' WHEN bloom_probability <= 0.6e0 THEN 'medium'
                         WHEN bloom_probability <= 0.8e0 THEN 'high' ELSE 'critical' END AS risk_level,
                    CAST(chlorophyll_a > 10e0 AS INTEGER) AS bloom_label) FROM p
)
SELECT min(obs_seq) AS obs_seq, * EXCLUDE (obs_seq) FROM scored GROUP BY ALL
