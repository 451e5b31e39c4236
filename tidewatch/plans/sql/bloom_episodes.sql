WITH m AS (
  SELECT obs_seq,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d')
              WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp",
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(chlorophyll_a) THEN NULL ELSE chlorophyll_a END AS chlorophyll_a, site_id, site_name,
         CASE WHEN isnan(bloom_probability) THEN NULL ELSE bloom_probability END AS bloom_probability, risk_level, bloom_label, data_source,
         CASE WHEN isnan(sst) THEN NULL ELSE sst END AS sea_surface_temperature, CASE WHEN isnan(turbidity) THEN NULL ELSE turbidity END AS turbidity, CASE WHEN isnan(salinity) THEN NULL ELSE salinity END AS salinity
  FROM bloom_measurements
), d AS (
  SELECT site_name, CAST("timestamp" AS DATE) AS day, count(*) AS r
  FROM m WHERE site_name IS NOT NULL AND "timestamp" IS NOT NULL AND bloom_label = 1
  GROUP BY 1, 2
), g AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY site_name ORDER BY day) AS INTEGER) AS island FROM d
)
SELECT site_name, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days,
       sum(r) AS "rows"
FROM g GROUP BY site_name, island
