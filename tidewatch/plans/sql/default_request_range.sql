WITH m AS (
  SELECT obs_seq,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d')
              WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp",
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(chlorophyll_a) THEN NULL ELSE chlorophyll_a END AS chlorophyll_a, site_id, site_name,
         CASE WHEN isnan(bloom_probability) THEN NULL ELSE bloom_probability END AS bloom_probability, risk_level, bloom_label, data_source,
         CASE WHEN isnan(sst) THEN NULL ELSE sst END AS sea_surface_temperature, CASE WHEN isnan(turbidity) THEN NULL ELSE turbidity END AS turbidity, CASE WHEN isnan(salinity) THEN NULL ELSE salinity END AS salinity
  FROM bloom_measurements
), cov AS (
  SELECT site_name AS site, strftime(min("timestamp"), '%Y-%m-%d') AS cs, strftime(max("timestamp"), '%Y-%m-%d') AS ce
  FROM m WHERE site_name IS NOT NULL GROUP BY site_name
)
SELECT r.request_id, coalesce(r.start_date, c.cs) AS start_date, coalesce(r.end_date, c.ce) AS end_date,
       coalesce((r.start_date IS NULL AND c.cs IS NOT NULL) OR (r.end_date IS NULL AND c.ce IS NOT NULL), false) AS filled
FROM risk_requests r LEFT JOIN cov c ON r.site = c.site
