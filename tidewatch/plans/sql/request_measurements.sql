WITH m AS (
  SELECT obs_seq,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d')
              WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp",
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(chlorophyll_a) THEN NULL ELSE chlorophyll_a END AS chlorophyll_a, site_id, site_name,
         CASE WHEN isnan(bloom_probability) THEN NULL ELSE bloom_probability END AS bloom_probability, risk_level, bloom_label, data_source,
         CASE WHEN isnan(sst) THEN NULL ELSE sst END AS sea_surface_temperature, CASE WHEN isnan(turbidity) THEN NULL ELSE turbidity END AS turbidity, CASE WHEN isnan(salinity) THEN NULL ELSE salinity END AS salinity
  FROM bloom_measurements
), v AS (
  SELECT request_id, site, start_date, end_date, user_question, submitted_at,
         (site IS NULL OR site = '' OR start_date IS NULL OR start_date = '' OR end_date IS NULL
          OR end_date = '' OR user_question IS NULL OR user_question = '') AS missing_fields,
         CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')
              WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime(start_date, '%Y-%m-%d %H:%M:%S') END AS start_ts,
         CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(end_date, '%Y-%m-%d')
              WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime(end_date, '%Y-%m-%d %H:%M:%S') END AS end_ts
  FROM risk_requests
), ok AS (
  SELECT request_id, site, start_ts, end_ts FROM v
  WHERE site IS NOT NULL AND site <> '' AND start_ts IS NOT NULL AND end_ts IS NOT NULL
)
SELECT ok.request_id, m.obs_seq, m."timestamp", m.latitude, m.longitude, m.chlorophyll_a,
       m.sea_surface_temperature, m.turbidity, m.bloom_label, m.bloom_probability
FROM ok JOIN m ON m.site_name = ok.site AND m."timestamp" BETWEEN ok.start_ts AND ok.end_ts
