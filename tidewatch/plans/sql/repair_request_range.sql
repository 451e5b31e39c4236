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
), b AS (
  SELECT v.request_id, v.start_date, v.end_date, CAST(v.start_ts AS DATE) AS s0, CAST(v.end_ts AS DATE) AS e0,
         CAST(c.cs AS DATE) AS lo, CAST(c.ce AS DATE) AS hi
  FROM v LEFT JOIN cov c ON v.site = c.site
), k AS (
  SELECT *, lo IS NOT NULL AND hi IS NOT NULL AND s0 IS NOT NULL AND e0 IS NOT NULL AS good,
         least(greatest(s0, lo), hi) AS s1, least(greatest(e0, lo), hi) AS e1 FROM b
), z AS (SELECT *, CASE WHEN s1 > e1 THEN s1 ELSE e1 END AS e2 FROM k)
SELECT request_id,
       CASE WHEN good THEN strftime(s1, '%Y-%m-%d') ELSE start_date END AS start_date,
       CASE WHEN good THEN strftime(e2, '%Y-%m-%d') ELSE end_date END AS end_date,
       CASE WHEN good THEN s1 <> s0 OR e2 <> e0 ELSE false END AS changed
FROM z
