WITH m AS (
  SELECT obs_seq,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d')
              WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp",
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(chlorophyll_a) THEN NULL ELSE chlorophyll_a END AS chlorophyll_a, site_id, site_name,
         CASE WHEN isnan(bloom_probability) THEN NULL ELSE bloom_probability END AS bloom_probability, risk_level, bloom_label, data_source,
         CASE WHEN isnan(sst) THEN NULL ELSE sst END AS sea_surface_temperature, CASE WHEN isnan(turbidity) THEN NULL ELSE turbidity END AS turbidity, CASE WHEN isnan(salinity) THEN NULL ELSE salinity END AS salinity
  FROM bloom_measurements
)
SELECT count(*) AS record_count,
       (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM m)) AS distinct_cells,
       count(DISTINCT CASE WHEN site_name <> 'Open Water' THEN site_name END) AS named_sites,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       avg(chlorophyll_a) AS chl_mean, stddev_samp(chlorophyll_a) AS chl_std,
       min(chlorophyll_a) AS chl_min, max(chlorophyll_a) AS chl_max
FROM m
