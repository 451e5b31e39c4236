WITH m AS (
  SELECT obs_seq,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d')
              WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp",
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(chlorophyll_a) THEN NULL ELSE chlorophyll_a END AS chlorophyll_a, site_id, site_name,
         CASE WHEN isnan(bloom_probability) THEN NULL ELSE bloom_probability END AS bloom_probability, risk_level, bloom_label, data_source,
         CASE WHEN isnan(sst) THEN NULL ELSE sst END AS sea_surface_temperature, CASE WHEN isnan(turbidity) THEN NULL ELSE turbidity END AS turbidity, CASE WHEN isnan(salinity) THEN NULL ELSE salinity END AS salinity
  FROM bloom_measurements
), daily AS (
  SELECT site_name, CAST("timestamp" AS DATE) AS day, count(*) AS n, avg(chlorophyll_a) AS chl_mean,
         max(chlorophyll_a) AS chl_max, count(*) FILTER (WHERE risk_level = 'critical') AS critical_rows
  FROM m WHERE site_name IS NOT NULL AND "timestamp" IS NOT NULL AND chlorophyll_a IS NOT NULL
  GROUP BY site_name, CAST("timestamp" AS DATE)
)
SELECT site_name, day,
       CAST(count(*) OVER w7 AS INTEGER) AS days_in_window, avg(chl_mean) OVER w7 AS chl_mean_7d,
       lag(day) OVER wp AS prev_day, chl_mean - lag(chl_mean) OVER wp AS change
FROM daily
WINDOW w7 AS (PARTITION BY site_name ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       wp AS (PARTITION BY site_name ORDER BY day)
